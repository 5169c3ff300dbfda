"""Round trips: known fields rendered into each board's layout, then extracted.

The pages and postings here are made up for the test.
"""

import html
import datetime

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from talentlake.functions import html as H
from talentlake.operators import extract as X
from talentlake.plans.extraction import flatten
from talentlake.schema import DETAIL_PAGES_SCHEMA, LISTING_PAGES_SCHEMA

NOISE = "<script>var t='<p>nao</p>'; if (a < b) { x(); }</script><style>p{margin:0}</style>"


def esc(text):
    return html.escape(text, quote=True).replace("\n", "<br>")


def page_a(f, noise=False, unclosed=False):
    def el(tag, cls, key):
        return f'<{tag} class="{cls}">{esc(f[key])}</{tag}>' if f.get(key) is not None else ""

    benefits = "".join(f"<li><span>{esc(b)}</span></li>" for b in f["benefits"])
    end = "" if unclosed else "</p>"
    paras = "".join(f"<p>{esc(p)}{end}" for p in f["paragraphs"])
    return (
        f"<html><head><meta charset='utf-8'>{NOISE if noise else ''}</head><body><div><section>"
        f"<ul>{el('li', 'job-breadcrumb__item job-breadcrumb__item--published job-breadcrumb__item--nostyle', 'date')}</ul>"
        f"{el('h1', 'job-shortdescription__title', 'title')}{el('h2', 'job-shortdescription__company', 'company')}"
        f"{el('span', 'job-hierarchylist__item job-hierarchylist__item--level', 'seniority')}"
        "</section><section><main><article><div>"
        + (f"<ul class='clearfix'><li><div><span>Faixa</span><span>{esc(f['salary'])}</span></div></li></ul>" if f.get("salary") is not None else "")
        + f"{el('span', 'info-localizacao', 'location')}{el('span', 'info-modelo-contratual', 'contract')}</div>"
        f"<div><ul>{benefits}</ul></div><div>{paras}</div>"
        "</article></main></section></div></body></html>"
    )


def page_b(f, noise=False):
    def el(tag, cls, key):
        return f'<{tag} class="{cls}">{esc(f[key])}</{tag}>' if f.get(key) is not None else ""

    def opt(key, before, after):
        return before + esc(f[key]) + after if f.get(key) is not None else ""

    salary = opt("salary", "<li><span><span><span>", "</span></span></span></li>")
    body = "".join("<p>" + esc(p) + "</p>" for p in f["paragraphs"])
    reqs = "".join("<p>" + esc(r) + "</p>" for r in f["requirements"])
    benefits = "".join("<span>" + esc(b) + "</span>" for b in f["benefits"])
    return (
        f"<html><head>{NOISE if noise else ''}</head><body><main><div><div><div><div><div><div>"
        f"<div>{el('h1', 'ps-2 ps-md-0 h4 fw-bold m-0 ajuste-titulo-vaga', 'title')}"
        f"{el('p', 'ps-2 ps-md-0 m-0 ajuste-nome-empresa', 'company')}</div>"
        f"<div><div></div><div></div><div><ul><li>Salário</li>{salary}</ul></div></div>"
        f"<ul>{opt('location', '<li>', '</li>')}{el('li', 'list-group-item border-0 px-0 d-flex', 'contract')}</ul>"
        "</div></div></div>"
        f"<div>{opt('date', '<p class=\"mb-0\"><small><b>', '</b></small></p>')}</div>"
        f"<div><div><div>{opt('heading1', '<p>', '</p>')}<div>{body}</div>{opt('heading2', '<p>', '</p>')}{reqs}"
        f"<div>{benefits}</div></div></div></div>"
        "</div></div></div></main></body></html>"
    )


A_FIELDS = dict(
    title="Engenheiro de Dados Sênior", company="Soluções Tucano & Cia", seniority="Sênior",
    date="Publicada há 3 dias", salary="De R$ 8.600 a R$ 11.700", location="São Paulo, SP",
    contract="CLT (Efetivo)", benefits=["Vale-refeição", "Plano de saúde"],
    paragraphs=['Experiência com python e "sql"; spark.', "Envie o currículo\natualizado."],
)
B_FIELDS = dict(
    title="Analista de Dados", company="Dados  Ltda", date="2024-11-05", salary=None, location="Recife - PE",
    contract=None, benefits=[], paragraphs=["Atuar com kafka."], heading1="Atividades",
    heading2="Requisitos", requirements=["docker e aws", "Inglês"],
)


def frame(spark, rows):
    day = datetime.date(2024, 11, 1)
    ts = datetime.datetime(2024, 11, 1, 8, 0, tzinfo=datetime.timezone.utc)
    data = [(pid, site, "busca", rank, pos, f"https://x.example/{pid}", day, ts, h) for pid, site, rank, pos, h in rows]
    return spark.createDataFrame(data, DETAIL_PAGES_SCHEMA)


def test_site_a_round_trip(spark):
    pages = frame(spark, [(1, "A", 1, 1, page_a(A_FIELDS, noise=True)), (2, "A", 1, 2, page_a(A_FIELDS, unclosed=True))])
    out = X.with_posting_fields(X.parse_detail_pages(pages)).orderBy("page_id").collect()
    for r in out:
        assert r.nome_vaga == A_FIELDS["title"]
        assert r.empresa == A_FIELDS["company"]
        assert r.nivel_experiencia == "Sênior"
        assert r.faixa_salario == A_FIELDS["salary"]
        assert r.localizacao == "São Paulo, SP"
        assert r.beneficios == A_FIELDS["benefits"]
        assert r.descricao_vaga == A_FIELDS["paragraphs"]
        assert r.missing == []


def test_site_b_defaults_and_description(spark):
    pages = frame(spark, [(3, "B", 4, 1, page_b(B_FIELDS, noise=True))])
    parsed = X.parse_detail_pages(pages)
    r = X.with_posting_fields(parsed).first()
    assert r.faixa_salario == "A Combinar" and r.modelo_contrato == "CLT" and r.nivel_experiencia == ""
    assert r.beneficios == []
    assert r.descricao_vaga == ["Atividades:", "Atuar com kafka.", "Requisitos:", "docker e aws", "Inglês"]
    flat = flatten(X.with_posting_fields(parsed)).first()
    assert flat.descricao_vaga == "Atividades: Atuar com kafka. Requisitos: docker e aws Inglês"
    assert flat.beneficios == ""
    d = X.default_missing_fields(parsed).first()
    assert (d.faixa_salario, d.modelo_contrato, d.nivel_experiencia) == ("A Combinar", "CLT", "")


def test_empty_element_is_not_missing(spark):
    fields = dict(B_FIELDS, salary="", contract="")
    r = X.with_posting_fields(X.parse_detail_pages(frame(spark, [(4, "B", 4, 1, page_b(fields))]))).first()
    assert r.faixa_salario == "" and r.modelo_contrato == ""


@pytest.mark.parametrize(
    "site,fields,missing",
    [
        ("A", dict(A_FIELDS, title=None), ["title"]),
        ("A", dict(A_FIELDS, location=None, seniority=None), ["seniority", "location"]),
        # without heading 2 the first requirement paragraph would take its place
        ("B", dict(B_FIELDS, title=None, heading2=None, requirements=[]), ["title", "heading2"]),
    ],
)
def test_rejects_name_missing_elements(spark, site, fields, missing):
    page = page_a(fields) if site == "A" else page_b(fields)
    postings = X.with_posting_fields(X.parse_detail_pages(frame(spark, [(5, site, 1, 1, page)])))
    accepted, rejects = X.split_rejects(postings)
    assert accepted.count() == 0
    assert X.reject_report(rejects).first().missing == missing


def test_closed_page_is_rejected_everywhere(spark):
    closed = "<html><body><div><p>Vaga encerrada</p></div></body></html>"
    postings = X.with_posting_fields(X.parse_detail_pages(frame(spark, [(6, "A", 1, 1, closed), (7, "B", 4, 1, closed)])))
    accepted, rejects = X.split_rejects(postings)
    assert accepted.count() == 0 and rejects.count() == 2


def test_rendered_text_rules():
    root = H.parse("<div><p>a&nbsp;&amp;  b<br>c <script>x</script><b>d</b>\n e</p></div>")
    assert H.rendered_text(H.select(root, H.compile_path("//p"))[0]) == "a & b\nc d e"


def test_repeated_stops_at_first_gap():
    root = H.parse("<div><span>1</span><span>2</span><i></i></div><div><span>x</span></div>")
    assert H.repeated_texts(root, H.compile_path("/div[1]/span[j]")) == ["1", "2"]
    assert H.repeated_texts(root, H.compile_path("/div[3]/span[j]")) == []


def test_repeated_elements_of_each_site(spark):
    """Worked by hand: a list item without its span ends site A's benefits; site B gives its body paragraphs."""
    gap = page_a({**A_FIELDS, "benefits": ["VR", "GAP", "Plano"]}).replace("<span>GAP</span>", "GAP")
    untitled = page_b({**B_FIELDS, "title": None, "paragraphs": ["Um  só\nparágrafo", "", "Dois &amp; três"]})
    none = page_b({**B_FIELDS, "paragraphs": []})
    pages = [(1, "A", 1, 1, gap), (1, "A", 1, 1, gap), (2, "B", 4, 1, untitled), (3, "B", 4, 2, none), (4, "A", 1, 2, none)]
    out = X.extract_repeated(X.parse_detail_pages(frame(spark, [*pages, (5, "C", 9, 1, gap)])))
    assert sorted(map(tuple, out.collect())) == [
        (1, "A", ["VR"]),
        (1, "A", ["VR"]),
        (2, "B", ["Um só\nparágrafo", "", "Dois &amp; três"]),
        (3, "B", []),
        (4, "A", []),
        (5, "C", []),
    ]


def test_listing_cards_in_page_order(spark):
    a = (
        "<html><body><div><div id='todasVagas'><ul>"
        "<li class='vaga odd'><header><div><h2><a href='https://a.example/1?x=1&amp;y=2'> Data  Engineer </a></h2></div></header></li>"
        "<li class='destaque'>sem vaga</li>"
        "<li class='vaga even'><header><h2><a href='https://a.example/1?x=1&amp;y=2'>Outra</a></h2></header></li>"
        "</ul></div></div></body></html>"
    )
    b = (
        "<html><body><main><section id='listagem-vagas'>"
        "<a class='text-decoration-none' href='https://b.example/9'><article><div>Analista</div></article></a>"
        "<a class='text-decoration-none x' href='https://b.example/8'>fora</a>"
        "</section></main></body></html>"
    )
    none = "<html><body><div class='captcha'><p>robô</p></div></body></html>"
    day = datetime.date(2024, 11, 1)
    ts = datetime.datetime(2024, 11, 1, tzinfo=datetime.timezone.utc)
    pages = spark.createDataFrame(
        [(1, "A", "s", 1, 1, day, ts, a), (2, "B", "s", 4, 1, day, ts, b), (3, "A", "s", 1, 2, day, ts, none)],
        LISTING_PAGES_SCHEMA,
    )
    cards = X.listing_cards(pages).orderBy("page_id", "position").select("page_id", "position", "url", "title").collect()
    assert [tuple(r) for r in cards] == [
        (1, 1, "https://a.example/1?x=1&y=2", "Data Engineer"),
        (1, 2, "https://a.example/1?x=1&y=2", "Outra"),
        (2, 1, "https://b.example/9", "Analista"),
    ]


def test_ids_are_gap_free_in_search_order(spark):
    rows = [(i, "A", (i * 7) % 3 + 1, (i * 5) % 11 + 1, "<html></html>") for i in range(60)]
    rows += [rows[3], rows[3]]
    df = frame(spark, rows).select("page_id", "search_rank", "position").repartition(7)
    out = X.assign_ids(df).collect()
    assert sorted(r.id for r in out) == list(range(1, len(rows) + 1))
    ordered = sorted(out, key=lambda r: r.id)
    keys = [(r.search_rank, r.position, r.page_id) for r in ordered]
    assert keys == sorted(keys)


def test_reject_reasons_count_each_missing_element(spark):
    pages = frame(spark, [
        (10, "A", 1, 1, page_a(dict(A_FIELDS, title=None, location=None))),
        (11, "A", 1, 2, page_a(dict(A_FIELDS, title=None))),
        (12, "A", 1, 3, page_a(A_FIELDS)),
        (13, "B", 4, 1, page_b(dict(B_FIELDS, company=None))),
    ])
    got = {(r.site, r.element): r.pages for r in X.reject_reasons(X.with_posting_fields(X.parse_detail_pages(pages))).collect()}
    assert got == {("A", "title"): 2, ("A", "location"): 1, ("B", "company"): 1}


def test_pages_are_parsed_a_few_at_a_time(spark):
    class Parsed(dict):
        alive = 0

        def __init__(self):
            Parsed.alive += 1
            super().__init__(alive=str(Parsed.alive))

        def __del__(self):
            Parsed.alive -= 1

    pages = frame(spark, [(i, "A", 1, i, "made up") for i in range(5000)]).select("page_id", "site", "html").repartition(8)
    schema = StructType([*pages.schema.fields[:2], StructField("alive", StringType())])
    rows = X.parse_pages(pages, schema, lambda site, html: Parsed(), lambda text: {"alive": text}).collect()
    assert sorted(r.page_id for r in rows) == list(range(5000))
    assert max(int(r.alive) for r in rows) <= 2 * X.PAGES_AT_A_TIME
