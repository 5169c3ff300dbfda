"""Hand-worked cases for each text rule, run through the Spark expressions."""

from pyspark.sql import functions as F

from talentlake.functions import skills as S
from talentlake.functions import text as T
from talentlake.operators import clean

AS_OF = "2024-11-13"


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["o"] for r in df.select("i", expr(F.col("v")).alias("o")).orderBy("i").collect()]


TITLES = [
    ("Engenheiro de Dados Sênior", True, True),
    ("Analista de Dados Pleno", True, True),
    ("Cientista de Dados", True, True),
    ("Senior Data Engineer", True, True),
    ("ENGENHEIRO DE DADOS", False, True),
    ("Analista de BI", False, True),
    ("Vaga de estágio em Marketing", True, True),
    ("Estágio em Dados", False, True),
    ("engenheiro(a) de dados", True, True),
    ("Engenheiro(a) de Dados", False, True),
    ("engenheiro de dados sênior", False, True),
    ("Analista Financeiro", False, False),
    (None, False, False),
]


def test_role_filter(spark):
    titles = [t for t, _, _ in TITLES]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "id int, nome_vaga string")
    folded = clean.fold_accents(df)
    strict = {r.id for r in clean.filter_roles(folded).collect()}
    loose = {r.id for r in clean.filter_roles(folded, ignore_case=True).collect()}
    assert strict == {i for i, (_, k, _) in enumerate(TITLES) if k}
    assert loose == {i for i, (_, _, k) in enumerate(TITLES) if k}


DATES = [
    ("Publicada em 05/11/2024", "05/11/2024"),
    ("Publicada em 2024-11-05", "05/11/2024"),
    ("2024-02-29", "29/02/2024"),
    ("Publicada há 3 dias", "10/11/2024"),
    ("Há mais de 30 dias", "14/10/2024"),
    ("Publicada ontem", "12/11/2024"),
    ("Publicada hoje", "13/11/2024"),
    ("há 2 horas", "11/11/2024"),
    ("há 1 mês", "12/11/2024"),
    ("PUBLICADA EM 01/10/2024", "01/10/2024"),
    ("Publicada há pouco", None),
    ("2024-13-40", None),
    ("2024-11-05 10:00", None),
    ("Fechada em 05/11/2024", "08/11/2024"),
    ("Publicada recentemente", "Publicada recentemente"),
    ("Publicada em", ""),
    (None, None),
    ("", None),
    ("há 99999999999 dias", None),
    ("há 739203 dias", None),
    ("há 739202 dias", "01/01/0001"),
]


def test_normalize_published(spark):
    got = one_column(spark, [d for d, _ in DATES], lambda c: T.normalize_published(T.fold_accents(c), AS_OF))
    assert got == [e for _, e in DATES]


def test_normalize_published_per_row_day(spark):
    df = spark.createDataFrame([("Publicada há 3 dias", "2024-10-20")], "t string, d string")
    out = df.select(T.normalize_published(T.fold_accents("t"), F.col("d").cast("date")).alias("o")).first().o
    assert out == "17/10/2024"


CONTRACTS = [
    ("Regime CLT", "CLT"),
    ("Profissional", "CLT"),
    ("Pessoa Jurídica", "PJ"),
    ("PJ", "PJ"),
    ("CLT ou PJ", "CLT"),
    ("Estágio", "ESTÁGIO"),
    ("Estagiário", "estagiario"),
    ("Temporário", "temporario"),
    ("Prestador de serviços (PJ)", "PJ"),
    (None, None),
    ("", ""),
]


def test_normalize_contract(spark):
    got = one_column(spark, [c for c, _ in CONTRACTS], lambda c: T.normalize_contract(T.fold_accents(c)))
    assert got == [e for _, e in CONTRACTS]


LOCATIONS = [
    ("São Paulo", "Sao Paulo", "Presencial"),
    ("São Paulo, SP", "Sao Paulo", "Presencial"),
    ("Rio de Janeiro - RJ", "Rio de Janeiro -", "Presencial"),
    ("Belo Horizonte/MG", "Belo Horizonte/", "Presencial"),
    ("Curitiba, PR, BR", "Curitiba", "Presencial"),
    ("100% Home Office", "100% Home Office", "Home Office"),
    ("Recife 08:00 - 17:00", "Recife", "Presencial"),
    ("40h semanais", "100% Home Office", "Home Office"),
    ("Híbrido, Campinas", "Hibrido", "Híbrido"),
    ("SP", "", "Presencial"),
    (None, None, "Presencial"),
    (" Natal ", "Natal", "Presencial"),
]


def test_normalize_location_and_work_mode(spark):
    locs = one_column(spark, [x for x, _, _ in LOCATIONS], lambda c: T.normalize_location(T.fold_accents(c)))
    assert locs == [e for _, e, _ in LOCATIONS]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(locs)], "i int, v string")
    modes = [r.o for r in df.select("i", T.classify_work_mode("v").alias("o")).orderBy("i").collect()]
    assert modes == [m for _, _, m in LOCATIONS]


def test_work_mode_literal_rule_misses_folded_hybrid(spark):
    df = spark.createDataFrame([("Hibrido",), ("híbrido",)], "v string")
    got = [r.o for r in df.select(T.classify_work_mode("v", match_unaccented=False).alias("o")).collect()]
    assert got == ["Presencial", "Híbrido"]


DESCRIPTIONS = [
    ("python sql spark", ["python", "sql", "spark"], ["python", "sql", "spark"]),
    ("Experiência com Python, SQL e AWS.", [], ["python", "sql", "aws"]),
    ("sql e sql com docker", ["sql", "sql", "docker"], ["sql", "docker"]),
    ("pyspark e nosql", [], ["sql", "spark"]),
    ("powerBi machineLearning", ["powerBi", "machineLearning"], ["machineLearning", "powerBi"]),
    ('Power BI; "big data"\nkafka', ["kafka"], ["kafka"]),
    (None, [], []),
    ("", [], []),
    ("python sql", [], ["python", "sql"]),
]


def test_skill_tokens_and_substrings(spark):
    texts = [d for d, _, _ in DESCRIPTIONS]
    assert one_column(spark, texts, S.skill_tokens) == [t for _, t, _ in DESCRIPTIONS]
    assert one_column(spark, texts, S.skills_by_substring) == [s for _, _, s in DESCRIPTIONS]


def test_description_tokens_edges(spark):
    got = one_column(spark, [" a  b ", "", "x y\tz", None], S.description_tokens)
    assert got == [["", "a", "b", ""], [""], ["x y", "z"], None]


FOLDS = [
    ("1ª 2º", "1a 2o"),
    ("ﬁm…", "fim..."),
    ("a b", "a b"),
    ("कु", "कु"),
    ("é", "e"),
    ("œßøł", "œßøł"),
    ("São Conceição", "Sao Conceicao"),
    ("", ""),
    (None, None),
]


def test_fold_accents(spark):
    got = one_column(spark, [f for f, _ in FOLDS], T.fold_accents)
    assert got == [e for _, e in FOLDS]
    again = one_column(spark, got, T.fold_accents)
    assert again == got


def test_upper_company_full_case_mapping(spark):
    assert one_column(spark, ["ação ß", "", None, " a "], T.upper_text) == ["AÇÃO SS", "", None, " A "]


SENIORITY = [("Júnior/Trainee", "Junior/Trainee"), ("Pleno", "Pleno"), ("Sênior", "Senior"), ("Estágio", "Estagio"), (None, "Pleno"), ("", "")]


def test_fill_seniority_after_folding(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(SENIORITY)], "id int, nivel_experiencia string")
    out = clean.fill_seniority(clean.fold_accents(df)).orderBy("id").collect()
    assert [r.nivel_experiencia for r in out] == [e for _, e in SENIORITY]
