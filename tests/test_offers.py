"""Job offers merged from their copies, against a plain version over all pairs."""

import os
import unicodedata

import pytest
import regex

from talentlake.functions.text import normalize_location
from talentlake.operators import clean, offers
from talentlake.schema import BRONZE_SCHEMA

WORDS = "um dois tres quatro cinco seis sete oito nove dez onze doze treze catorze quinze"


def agreed(text):
    """What texts have in common when they agree; None agrees with nothing."""
    folded = "".join(c for c in unicodedata.normalize("NFKD", text or "") if not unicodedata.combining(c))
    return regex.sub(r"\s+", " ", folded.lower()).strip() or None


def plain_jobs(rows, places, columns):
    """Jobs by comparing every two postings that agree in title, company and place."""
    rows = {r["id"]: {c: None if r[c] == "" else r[c] for c in columns} for r in rows}
    words, parent, same = {}, {i: i for i in rows}, {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, r in sorted(rows.items()):
        key = (agreed(r["nome_vaga"]), agreed(r["empresa"]), agreed(places[i]))
        words[i] = {w for w in regex.split(r"[^\p{L}\p{Nd}]+", (r["descricao_vaga"] or "").lower()) if w}
        if None in key or len(words[i]) < 5:
            continue
        for other in same.setdefault(key, []):
            if len(words[i] & words[other]) >= 0.8 * len(words[i] | words[other]):
                a, b = sorted((find(i), find(other)))
                parent[b] = a
        same[key].append(i)
    jobs = {}
    for i in sorted(rows):
        jobs.setdefault(find(i), []).append(i)
    return {
        job: (len(ids), *[next((rows[i][c] for i in ids if rows[i][c] is not None), None) for c in columns if c != "id"])
        for job, ids in jobs.items()
    }


def merged(df, columns):
    rows = df.collect()
    assert len(rows) == len({r.id for r in rows})
    return {r.id: (r.copies, *[r[c] for c in columns if c != "id"]) for r in rows}


def test_copies_complete_each_other(spark, scratch):
    # Made-up postings; the columns not named are null.
    rows = [
        {"id": 3, "nome_vaga": "Analista de Dados", "empresa": "Ágil", "localizacao": "Recife, PE", "salario": 5.0,
         "descricao_vaga": WORDS},
        {"id": 1, "nome_vaga": "analista  de dados", "empresa": "agil ", "localizacao": "RECIFE", "beneficios": "",
         "descricao_vaga": WORDS + " mais"},
        {"id": 2, "nome_vaga": "Analista de Dados", "empresa": "Ágil", "localizacao": "Recife", "beneficios": "Vale",
         "descricao_vaga": WORDS + " mais tres outras palavras aqui"},
        {"id": 4, "nome_vaga": "Analista de Dados", "empresa": "Outra", "localizacao": "Recife", "descricao_vaga": WORDS},
        {"id": 5, "nome_vaga": "Analista de Dados", "empresa": None, "localizacao": "Recife", "descricao_vaga": WORDS},
        {"id": 6, "nome_vaga": "Analista de Dados", "empresa": None, "localizacao": "Recife", "descricao_vaga": WORDS},
        {"id": 7, "nome_vaga": "Analista de Dados", "empresa": "Ágil", "localizacao": "Recife", "descricao_vaga": "a b c"},
    ]
    full = [tuple(r.get(c) for c in BRONZE_SCHEMA.names) for r in rows]
    df = spark.createDataFrame(full + full[:2], BRONZE_SCHEMA)
    got = {r.id: r for r in offers.unique_jobs(spark, df, scratch).collect()}
    assert {i: r.copies for i, r in got.items()} == {1: 3, 4: 1, 5: 1, 6: 1, 7: 1}
    assert (got[1].salario, got[1].beneficios, got[1].localizacao) == (5.0, "Vale", "RECIFE")


def test_no_postings(spark, scratch):
    assert offers.unique_jobs(spark, spark.createDataFrame([], BRONZE_SCHEMA), scratch).count() == 0
