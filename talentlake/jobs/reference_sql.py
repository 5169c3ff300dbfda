"""DuckDB SQL stating what several jobs return, for checking them.

Each constant is one SELECT over the stored tables, registered as views
under their table names (bronze_postings, detail_pages, ...). The silver
rules are written out once as a WITH clause and shared. DuckDB's accent
stripping is not NFKD; with the two ordinal indicators mapped as NFKD maps
them it agrees with the silver folding on the stored texts, and the
Unicode corner cases are covered by the rule tests instead.
"""

from __future__ import annotations

from talentlake.schema import TEXT_COLUMNS
from talentlake.vocab import ROLES, SKILLS

RUN_DAY_SQL = "DATE '2024-11-13'"


def _fold(x: str) -> str:
    return f"replace(replace(strip_accents({x}), 'º', 'o'), 'ª', 'a')"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _re2_literal(text: str) -> str:
    special = set("\\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text).replace("'", "''")


ROLES_RE2 = "|".join(_re2_literal(r) for r in ROLES)
SKILLS_LIST = "[" + ", ".join(f"'{s}'" for s in SKILLS) + "]"


def _published(t: str) -> str:
    rest = f"regexp_replace({t}, '(?i)publicada\\s*em\\s*', '', 'g')"
    fmt = "'%d/%m/%Y'"
    return f"""CASE
      WHEN {t} IS NULL OR {t} = '' THEN NULL
      WHEN regexp_matches({rest}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN strftime(try_strptime({rest}, '%Y-%m-%d'), {fmt})
      WHEN contains(lower({rest}), 'ha') THEN strftime({RUN_DAY_SQL} - try_cast(nullif(regexp_extract({rest}, '([0-9]+)', 1), '') AS INTEGER), {fmt})
      WHEN contains(lower({rest}), 'ontem') THEN strftime({RUN_DAY_SQL} - 1, {fmt})
      WHEN contains(lower({rest}), 'hoje') THEN strftime({RUN_DAY_SQL}, {fmt})
      ELSE {rest} END"""


def _contract(t: str) -> str:
    low = f"lower({t})"
    return f"""CASE
      WHEN {t} IS NULL OR {t} = '' THEN {t}
      WHEN contains({low}, 'clt') OR contains({low}, 'profissional') THEN 'CLT'
      WHEN contains({low}, 'pessoa juridica') OR contains({low}, 'pj') THEN 'PJ'
      WHEN contains({low}, 'estagio') THEN 'ESTÁGIO'
      ELSE {low} END"""


def _location(t: str) -> str:
    s1 = _strip(f"regexp_replace({t}, '\\b[A-Z]{{2}}\\b$', '')")
    s2 = _strip(f"split_part({s1}, ',', 1)")
    s3 = _strip(f"regexp_replace({s2}, '[0-9]{{2}}:[0-9]{{2}}(?:\\s*-\\s*[0-9]{{2}}:[0-9]{{2}})*', '', 'g')")
    return f"""CASE
      WHEN {t} IS NULL OR {t} = '' THEN {t}
      WHEN regexp_matches({s3}, '[0-9]+h') THEN '100% Home Office'
      ELSE {s3} END"""


def work_mode(loc: str) -> str:
    low = f"lower({loc})"
    return f"""CASE
      WHEN contains({low}, 'home office') THEN 'Home Office'
      WHEN contains({low}, 'híbrido') OR contains({low}, 'hibrido') THEN 'Híbrido'
      ELSE 'Presencial' END"""


def silver_cte(ignore_case: bool = False) -> str:
    """WITH clause ending in a ``silver`` relation: build_silver over bronze_postings."""
    landed = ", ".join([f"nullif({c}, '') AS {c}" for c in TEXT_COLUMNS])
    folded = ", ".join([f"{_fold(c)} AS {c}" for c in TEXT_COLUMNS])
    flags = "(?i)" if ignore_case else ""
    return f"""WITH landed AS (SELECT id, {landed}, salario FROM bronze_postings),
folded AS (SELECT id, {folded}, salario FROM landed),
kept AS (SELECT DISTINCT * FROM folded WHERE nome_vaga IS NOT NULL AND regexp_matches(nome_vaga, '{flags}(?:{ROLES_RE2})')),
silver AS (
  SELECT id, nome_vaga, upper(empresa) AS empresa,
    coalesce(nivel_experiencia, 'Pleno') AS nivel_experiencia,
    {_published('data_publicacao')} AS data_publicacao,
    faixa_salario,
    {_location('localizacao')} AS localizacao,
    {_contract('modelo_contrato')} AS modelo_contrato,
    coalesce(beneficios, 'Não informado') AS beneficios,
    descricao_vaga, salario
  FROM kept)
"""


SILVER_COLUMNS_SQL = "id, nome_vaga, empresa, nivel_experiencia, data_publicacao, faixa_salario, localizacao, modelo_contrato, beneficios, descricao_vaga, salario"
BRONZE_AS_LANDED_SQL = "SELECT id, " + ", ".join(f"nullif({c}, '') AS {c}" for c in TEXT_COLUMNS) + ", salario FROM bronze_postings"
FOLDED_BRONZE_SQL = "SELECT id, " + ", ".join(f"{_fold(c)} AS {c}" for c in TEXT_COLUMNS) + ", salario FROM bronze_postings"

# ------------------------------------------------------------ silver layer and its rules

SILVER_SQL = silver_cte() + f"SELECT {SILVER_COLUMNS_SQL} FROM silver"
SILVER_ANY_CASE_SQL = silver_cte(ignore_case=True) + f"SELECT {SILVER_COLUMNS_SQL} FROM silver"
FOLDED_POSTINGS_SQL = FOLDED_BRONZE_SQL
DISTINCT_FOLDED_POSTINGS_SQL = f"SELECT DISTINCT * FROM ({FOLDED_BRONZE_SQL})"
DATA_ROLE_POSTINGS_SQL = f"SELECT * FROM ({FOLDED_BRONZE_SQL}) WHERE regexp_matches(nome_vaga, '(?:{ROLES_RE2})')"
NORMALIZED_DATES_SQL = f"SELECT id, {_published(_fold('data_publicacao'))} AS data_publicacao FROM bronze_postings"
NORMALIZED_CONTRACTS_SQL = f"SELECT id, {_contract(_fold('modelo_contrato'))} AS modelo_contrato FROM bronze_postings"
NORMALIZED_LOCATIONS_SQL = f"SELECT id, {_location(_fold('localizacao'))} AS localizacao FROM bronze_postings"
SENIORITY_FILLED_SQL = "SELECT id, coalesce(nivel_experiencia, 'Pleno') AS nivel_experiencia FROM bronze_postings"
BENEFITS_FILLED_SQL = "SELECT id, coalesce(beneficios, 'Não informado') AS beneficios FROM bronze_postings"

# ------------------------------------------------------------ measures over silver

LOCATION_COUNTS_SQL = silver_cte() + "SELECT localizacao, count(*) AS quantidade_vagas_por_localizacao FROM silver GROUP BY 1"
CONTRACT_COUNTS_SQL = silver_cte() + "SELECT modelo_contrato, count(*) AS quantidade_por_contrato FROM silver GROUP BY 1"
SENIORITY_COUNTS_SQL = silver_cte() + "SELECT nivel_experiencia, count(*) AS quantidade_por_nivel_experiencia FROM silver GROUP BY 1"
TITLE_COUNTS_SQL = silver_cte() + "SELECT nome_vaga, count(*) AS quantidade_vagas_por_cargo FROM silver GROUP BY 1"
TITLE_SALARY_MEANS_SQL = silver_cte() + "SELECT nome_vaga, avg(salario) AS media_salarial FROM silver GROUP BY 1"
WORK_MODES_SQL = silver_cte() + f"SELECT id, {work_mode('localizacao')} AS modalidade_trabalho FROM silver"
WORK_MODE_SHARES_SQL = silver_cte() + f"""SELECT modalidade_trabalho, count(*) / (SELECT count(*) FROM silver) AS percentual_vagas
FROM (SELECT {work_mode('localizacao')} AS modalidade_trabalho FROM silver) GROUP BY 1"""


def _with_measure(key: str, name: str, agg: str = "count(*)") -> str:
    return silver_cte() + f"""SELECT s.*, m.{name} FROM silver s
LEFT JOIN (SELECT {key}, {agg} AS {name} FROM silver GROUP BY 1) m ON s.{key} = m.{key}"""


POSTINGS_WITH_LOCATION_COUNT_SQL = _with_measure("localizacao", "quantidade_vagas_por_localizacao")
POSTINGS_WITH_CONTRACT_COUNT_SQL = _with_measure("modelo_contrato", "quantidade_por_contrato")
POSTINGS_WITH_SENIORITY_COUNT_SQL = _with_measure("nivel_experiencia", "quantidade_por_nivel_experiencia")
POSTINGS_WITH_TITLE_DEMAND_SQL = _with_measure("nome_vaga", "quantidade_vagas_por_cargo")
POSTINGS_WITH_TITLE_SALARY_MEAN_SQL = _with_measure("nome_vaga", "media_salarial", "avg(salario)")
POSTINGS_WITH_WORK_MODE_SHARE_SQL = silver_cte() + f"""SELECT s.*, w.modalidade_trabalho, w.percentual_vagas
FROM silver s JOIN (
  SELECT modalidade_trabalho, count(*) / (SELECT count(*) FROM silver) AS percentual_vagas
  FROM (SELECT {work_mode('localizacao')} AS modalidade_trabalho FROM silver) GROUP BY 1) w
ON w.modalidade_trabalho = {work_mode('s.localizacao')}"""

TOP_COMPANIES_SQL = silver_cte() + """SELECT CAST(row_number() OVER (ORDER BY postings DESC, empresa) AS INTEGER) AS rank,
  empresa, postings, postings / (SELECT count(*) FROM silver) AS share
FROM (SELECT empresa, count(*) AS postings FROM silver WHERE empresa IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20"""
SENIORITY_BY_WORK_MODE_SQL = silver_cte() + f"""SELECT nivel_experiencia, {work_mode('localizacao')} AS modalidade_trabalho, count(*) AS postings
FROM silver GROUP BY 1, 2"""
BENEFIT_FREQUENCY_SQL = silver_cte() + """SELECT beneficio, count(DISTINCT id) AS postings,
  count(DISTINCT id) / (SELECT count(*) FROM silver) AS share
FROM (SELECT id, unnest(string_split(beneficios, ', ')) AS beneficio FROM silver WHERE beneficios <> 'Não informado')
WHERE beneficio <> '' GROUP BY 1"""
_PUBLISHED = "CASE WHEN regexp_full_match(data_publicacao, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(data_publicacao, '%d/%m/%Y') AS DATE) END"
POSTING_AGES_SQL = silver_cte() + f"""SELECT id, published, CAST({RUN_DAY_SQL} - published AS INTEGER) AS age_days
FROM (SELECT id, {_PUBLISHED} AS published FROM silver)"""
WEEKLY_PUBLICATIONS_SQL = silver_cte() + f"""SELECT CAST(date_trunc('week', published) AS DATE) AS week_start, count(*) AS postings
FROM (SELECT {_PUBLISHED} AS published FROM silver) GROUP BY 1"""
SALARY_MEDIANS_SQL = silver_cte() + """SELECT nivel_experiencia, count(*) AS with_salary, quantile_cont(salario, 0.5) AS median_salary,
  min(salario) AS min_salary, max(salario) AS max_salary
FROM silver WHERE salario IS NOT NULL GROUP BY 1"""

# ------------------------------------------------------------ bronze tokens and titles

_TOKENS = "string_split_regex(descricao_vaga, '[ \\t\\n\\x0B\\f\\r]+')"
DESCRIPTION_TOKENS_SQL = f"""SELECT id, CAST(pos - 1 AS INTEGER) AS pos, token FROM (
  SELECT id, unnest(tokens) AS token, unnest(generate_series(1, len(tokens))) AS pos
  FROM (SELECT id, {_TOKENS} AS tokens FROM bronze_postings WHERE descricao_vaga IS NOT NULL))"""
SKILL_TOKENS_SQL = f"SELECT * FROM ({DESCRIPTION_TOKENS_SQL}) WHERE list_contains({SKILLS_LIST}, token)"
SUBSTRING_SKILLS_SQL = f"""SELECT id, CASE WHEN descricao_vaga IS NULL THEN []::VARCHAR[]
  ELSE list_filter({SKILLS_LIST}, lambda s: contains(lower(descricao_vaga), lower(s))) END AS skills FROM bronze_postings"""
FREQUENT_TITLES_SQL = """SELECT nome_vaga, count(*) AS postings FROM bronze_postings WHERE nome_vaga IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM bronze_postings)"""

# ------------------------------------------------------------ storage round trips

STORED_POSTINGS_SQL = "SELECT * FROM bronze_postings"
LANDED_POSTINGS_SQL = BRONZE_AS_LANDED_SQL

# ------------------------------------------------------------ crawl statistics

URL_LIFETIMES_SQL = """SELECT url, min(site) AS site, min(crawl_day) AS first_day, max(crawl_day) AS last_day,
  count(DISTINCT crawl_day) AS days_seen, count(*) AS fetches FROM detail_pages GROUP BY 1"""
NEW_URLS_PER_DAY_SQL = """SELECT crawl_day, site, count(*) AS new_urls FROM (
  SELECT url, site, min(crawl_day) AS crawl_day FROM detail_pages GROUP BY 1, 2) GROUP BY 1, 2"""

# ------------------------------------------------------------ gold and skill reports

_SKILL_TOKENS_OF_TEXT = (
    f"list_filter(string_split_regex(coalesce(descricao_vaga, ''), '[ \\t\\n\\x0B\\f\\r]+'), "
    f"lambda t: list_contains({SKILLS_LIST}, t))"
)
_SKILL_SUBSTRINGS_OF_TEXT = (
    f"CASE WHEN descricao_vaga IS NULL THEN []::VARCHAR[] "
    f"ELSE list_filter({SKILLS_LIST}, lambda s: contains(lower(descricao_vaga), lower(s))) END"
)


def gold_cte(skills_expr: str = _SKILL_TOKENS_OF_TEXT, require_skill: bool = False) -> str:
    """WITH clause ending in a ``gold`` relation over the silver rules."""
    keep = "WHERE len(principais_habilidades) > 0" if require_skill else ""
    return silver_cte() + f""", base AS (SELECT *, {skills_expr} AS principais_habilidades FROM silver),
s AS (SELECT * FROM base {keep}),
gold AS (
  SELECT s.*, t.media_salarial, l.n AS quantidade_vagas_por_localizacao, c.n AS quantidade_por_contrato,
    e.n AS quantidade_por_nivel_experiencia, {work_mode('s.localizacao')} AS modalidade_trabalho,
    w.share AS percentual_vagas, t.n AS quantidade_vagas_por_cargo
  FROM s
  LEFT JOIN (SELECT nome_vaga, avg(salario) AS media_salarial, count(*) AS n FROM s GROUP BY 1) t ON s.nome_vaga = t.nome_vaga
  LEFT JOIN (SELECT localizacao, count(*) AS n FROM s GROUP BY 1) l ON s.localizacao = l.localizacao
  LEFT JOIN (SELECT modelo_contrato, count(*) AS n FROM s GROUP BY 1) c ON s.modelo_contrato = c.modelo_contrato
  LEFT JOIN (SELECT nivel_experiencia, count(*) AS n FROM s GROUP BY 1) e ON s.nivel_experiencia = e.nivel_experiencia
  LEFT JOIN (SELECT m, count(*) / (SELECT count(*) FROM s) AS share
             FROM (SELECT {work_mode('localizacao')} AS m FROM s) GROUP BY 1) w ON w.m = {work_mode('s.localizacao')})
"""


GOLD_COLUMNS_SQL = (
    SILVER_COLUMNS_SQL + ", principais_habilidades, media_salarial, quantidade_vagas_por_localizacao, "
    "quantidade_por_contrato, quantidade_por_nivel_experiencia, modalidade_trabalho, percentual_vagas, "
    "quantidade_vagas_por_cargo"
)
GOLD_SQL = gold_cte() + f"SELECT {GOLD_COLUMNS_SQL} FROM gold"
GOLD_SUBSTRING_SKILLS_SQL = gold_cte(_SKILL_SUBSTRINGS_OF_TEXT) + f"SELECT {GOLD_COLUMNS_SQL} FROM gold"
GOLD_SKILLED_ONLY_SQL = gold_cte(require_skill=True) + f"SELECT {GOLD_COLUMNS_SQL} FROM gold"

SKILLS_PER_DESCRIPTION_SQL = silver_cte() + f"""SELECT descricao_vaga, list_sort(flatten(list(toks))) AS skills
FROM (SELECT descricao_vaga, {_SKILL_TOKENS_OF_TEXT} AS toks FROM silver)
WHERE len(toks) > 0 GROUP BY 1"""

_ROW_SKILLS = "SELECT id, nome_vaga, unnest(list_distinct(principais_habilidades)) AS skill FROM gold"
SKILL_COUNTS_SQL = gold_cte() + """SELECT skill, count(*) AS postings, sum(m) AS mentions FROM (
  SELECT id, skill, len(list_filter(principais_habilidades, lambda x: x = skill)) AS m
  FROM (SELECT id, principais_habilidades, unnest(list_distinct(principais_habilidades)) AS skill FROM gold))
GROUP BY 1"""
SKILL_PAIR_COUNTS_SQL = gold_cte() + f"""SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
FROM ({_ROW_SKILLS}) a JOIN ({_ROW_SKILLS}) b ON a.id = b.id AND a.skill < b.skill GROUP BY 1, 2"""
TOP_SKILLS_PER_TITLE_SQL = gold_cte() + f"""SELECT nome_vaga, CAST(rank AS INTEGER) AS rank, skill, postings FROM (
  SELECT nome_vaga, skill, postings, row_number() OVER (PARTITION BY nome_vaga ORDER BY postings DESC, skill) AS rank
  FROM (SELECT nome_vaga, skill, count(*) AS postings FROM ({_ROW_SKILLS}) GROUP BY 1, 2))
WHERE rank <= 5"""
TITLE_PROFILES_SQL = gold_cte() + f"""SELECT p.nome_vaga, p.postings, p.remote_share, p.media_salarial, t.top_skill
FROM (SELECT nome_vaga, count(*) AS postings, avg(CASE WHEN modalidade_trabalho = 'Home Office' THEN 1.0 ELSE 0.0 END) AS remote_share,
        avg(salario) AS media_salarial FROM gold GROUP BY 1) p
LEFT JOIN (SELECT nome_vaga, arg_min(skill, (-postings, skill)) AS top_skill
           FROM (SELECT nome_vaga, skill, count(*) AS postings FROM ({_ROW_SKILLS}) GROUP BY 1, 2) GROUP BY 1) t
ON p.nome_vaga = t.nome_vaga"""

PAY_BY_WORK_MODE_SQL = silver_cte() + f"""SELECT {work_mode('localizacao')} AS modalidade_trabalho, nivel_experiencia,
  count(*) AS postings, count(salario) AS with_salary, avg(salario) AS mean_salary,
  quantile_cont(salario, 0.5) AS median_salary
FROM silver GROUP BY 1, 2"""
_WEEK = "CAST(date_trunc('week', CASE WHEN regexp_full_match(data_publicacao, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(data_publicacao, '%d/%m/%Y') AS DATE) END) AS DATE)"
WEEKLY_SKILL_MENTIONS_SQL = gold_cte() + f"""SELECT week_start, skill, count(*) AS postings, sum(m) AS mentions FROM (
  SELECT {_WEEK} AS week_start, skill, len(list_filter(principais_habilidades, lambda x: x = skill)) AS m
  FROM (SELECT data_publicacao, principais_habilidades, unnest(list_distinct(principais_habilidades)) AS skill FROM gold))
GROUP BY 1, 2"""
