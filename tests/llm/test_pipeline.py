"""The corpus pipeline on odd rows, clashing columns and empty tables. All texts and credentials are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

WORDS = [a + b for a in "bo da fe gi ku la mi no pu ra".split() for b in "lan mer nok pil rus sat tov".split()]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, Toxicity string, benchmark_hits int, secrets int"


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ITEM = prose(1000, 12)
TOKEN = "password = Zx81Qm55Lw20Ty"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables, and their documents by id."""
    folder = str(tmp_path_factory.mktemp("pipeline"))
    texts = {i: prose(i) + (" vile scum" * 6 if i % 4 == 0 else "") for i in range(1, 61)}
    texts |= {61: texts[1], 62: texts[2] + " end", 63: f"{prose(63)} {ITEM} {prose(64)}", 65: f"{prose(65)} {TOKEN} {prose(66)}", 67: None, 68: ""}
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), f"own{i}", i, -i) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[4]], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(1, 61)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_stages_keep_foreign_columns_and_clean_documents(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    after = {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        after[name] = rows = docs.collect()
        assert all((r.Toxicity, r.benchmark_hits, r.secrets) == (f"own{r.doc_id}", r.doc_id, -r.doc_id) for r in rows)
    ids = {name: sorted(r.doc_id for r in rows) for name, rows in after.items()}
    clean = [i for i in texts if i % 4 or i > 60]
    assert ids["toxicity"] == sorted([*clean, 5])  # one row is there twice
    assert ids["near duplicates"] == [i for i in clean if i not in (61, 62)]
    assert ids["benchmark decontamination"] == ids["secrets"] == [i for i in clean if i not in (61, 62, 63)]
    masked = {r.doc_id: r for r in after["secrets"]}
    assert TOKEN.split()[-1] not in masked[65].text and masked[65].n_chars == len(masked[65].text)
    assert all(r.text == texts[i] for i, r in masked.items() if i != 65)
    assert pipeline.mask_secrets(spark, docs.select("doc_id", "text"), folder).columns == ["doc_id", "text"]


def test_whole_pipeline_on_full_and_empty_tables(spark, corpus, tmp_path):
    folder, _ = corpus
    mixed = pipeline.run(spark, folder)
    assert mixed.count() > 20 and mixed.where("taken <= 0").count() == 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
