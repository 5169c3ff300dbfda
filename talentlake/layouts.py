"""Page layouts of the two job boards: where each posting field sits.

Paths address elements of the stored HTML (see functions.html). ``{j}``
runs over sibling numbers 1, 2, ... until the first miss. A field whose
path matches nothing is absent; required fields that are absent reject the
page. These paths are part of the data contract with the boards.
"""

# Site A search-result page: cards and their links.
SITE_A_CARDS = "//div[@id='todasVagas']/ul/li[contains(@class, 'vaga')]"
SITE_A_CARD_LINK = ".//h2/a"

# Site B search-result page: each card is its own link.
SITE_B_CARDS = "//section[@id='listagem-vagas']//a[@class='text-decoration-none']"

# Site A posting page.
SITE_A = {
    "title": "//h1[@class='job-shortdescription__title']",
    "company": "//h2[@class='job-shortdescription__company']",
    "seniority": "//span[@class='job-hierarchylist__item job-hierarchylist__item--level']",
    "date": "//li[@class='job-breadcrumb__item job-breadcrumb__item--published job-breadcrumb__item--nostyle']",
    "salary": "//ul[@class='clearfix']/li[1]/div/span[2]",
    "location": "//span[@class='info-localizacao']",
    "contract": "//span[@class='info-modelo-contratual']",
    "benefits": "/html/body/div/section[2]/main/article/div[2]/ul/li[j]/span",
    "paragraphs": "/html/body/div/section[2]/main/article/div[3]/p[j]",
}

# Site B posting page; most paths start at its content block.
SITE_B_BLOCK = "/html/body/main/div/div/div[1]"
SITE_B = {
    "title": "//h1[@class='ps-2 ps-md-0 h4 fw-bold m-0 ajuste-titulo-vaga']",
    "company": "//p[@class='ps-2 ps-md-0 m-0 ajuste-nome-empresa']",
    "date": "//p[@class='mb-0']/small/b",
    "salary": SITE_B_BLOCK + "/div[1]/div[1]/div/div[2]/div[3]/ul/li[2]/span/span/span",
    "location": SITE_B_BLOCK + "/div[1]/div[1]/div/ul/li[1]",
    "contract": "//li[@class='list-group-item border-0 px-0 d-flex']",
    "benefits": SITE_B_BLOCK + "/div[3]/div[1]/div/div[2]/span[j]",
    "heading1": SITE_B_BLOCK + "/div[3]/div[1]/div/p[1]",
    "paragraphs": SITE_B_BLOCK + "/div[3]/div[1]/div/div[1]/p[j]",
    "heading2": SITE_B_BLOCK + "/div[3]/div[1]/div/p[2]",
    # requirement paragraphs are p[3], p[4], ...
    "requirements": SITE_B_BLOCK + "/div[3]/div[1]/div/p[j]",
}
SITE_B_FIRST_REQUIREMENT = 3

# Required elements per site, in report order; a page missing any is rejected.
REQUIRED = {
    "A": ["title", "company", "seniority", "date", "salary", "location", "contract"],
    "B": ["title", "company", "date", "location", "heading1", "heading2"],
}
