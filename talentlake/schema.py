"""Declared schemas of every layer.

The Portuguese column names are the data contract of the landing CSV and of
the silver and gold layers, so they are kept as they are.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The ten landing columns, in CSV order.
RAW_COLUMNS = [
    "id",
    "nome_vaga",
    "empresa",
    "nivel_experiencia",
    "data_publicacao",
    "faixa_salario",
    "localizacao",
    "modelo_contrato",
    "beneficios",
    "descricao_vaga",
]

TEXT_COLUMNS = RAW_COLUMNS[1:]

RAW_SCHEMA = StructType(
    [StructField("id", LongType(), True)]
    + [StructField(c, StringType(), True) for c in TEXT_COLUMNS]
)

# Bronze and silver carry an optional numeric monthly salary after the ten columns.
BRONZE_SCHEMA = StructType(RAW_SCHEMA.fields + [StructField("salario", DoubleType(), True)])
BRONZE_COLUMNS = RAW_COLUMNS + ["salario"]
SILVER_COLUMNS = BRONZE_COLUMNS

# Columns gold adds after the silver ones, in order. media_salarial only
# exists when the input has salario.
GOLD_METRIC_COLUMNS = [
    "principais_habilidades",
    "media_salarial",
    "quantidade_vagas_por_localizacao",
    "quantidade_por_contrato",
    "quantidade_por_nivel_experiencia",
    "modalidade_trabalho",
    "percentual_vagas",
    "quantidade_vagas_por_cargo",
]

# Extracted postings: the landing columns before the two lists are flattened.
EXTRACTED_FIELDS = [
    "nome_vaga",
    "empresa",
    "nivel_experiencia",
    "data_publicacao",
    "faixa_salario",
    "localizacao",
    "modelo_contrato",
]

# A posting's fields as shown on its page, and with the page they come from.
POSTING_FIELDS = EXTRACTED_FIELDS + ["beneficios", "descricao_vaga"]
CURRENT_COLUMNS = ["url", "page_id", "fetched_at"] + POSTING_FIELDS

DETAIL_PAGES_SCHEMA = StructType(
    [
        StructField("page_id", LongType(), True),
        StructField("site", StringType(), True),
        StructField("search", StringType(), True),
        StructField("search_rank", IntegerType(), True),
        StructField("position", IntegerType(), True),
        StructField("url", StringType(), True),
        StructField("crawl_day", DateType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("html", StringType(), True),
    ]
)

LISTING_PAGES_SCHEMA = StructType(
    [
        StructField("page_id", LongType(), True),
        StructField("site", StringType(), True),
        StructField("search", StringType(), True),
        StructField("search_rank", IntegerType(), True),
        StructField("page_no", IntegerType(), True),
        StructField("crawl_day", DateType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("html", StringType(), True),
    ]
)

STRING_LIST = ArrayType(StringType(), True)
