"""Classifiers by held-out accuracy, mixing by its targets, vector search by recall, and the whole pipeline."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
import numpy as np
import pytest
from helpers import by_id, documents, invented_texts
from pyspark.sql import functions as F

from salesmart.llm.byte_contexts import ContextModel
from salesmart.llm.language_id import document_languages, learn_languages, predict_language
from salesmart.llm.quality_classifier import document_quality, learn_quality, score_quality, train_network
from salesmart.llm.source_mixing import mix_sources
from salesmart.llm.vector_search import hilbert_keys, nearest_neighbours

TEXTS = invented_texts(80, seed=9)


def test_language_of_held_out_texts(spark, tables_root):
    tables = f"{tables_root}/sf0.01"
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, tables).join(truth, "doc_id").filter("held_out").collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.97


def test_language_of_odd_texts(spark):
    model = ContextModel({"en": [b"the cat and the dog"], "fr": ["le chat et le chien été".encode()]})
    got = by_id(predict_language(documents(spark, [None, "", "123 !?", "the dog", "le chien", "漢字"]), model))
    assert [got[i][0] for i in (0, 3, 6, 9, 12)] == ["und", "und", "und", "en", "fr"]
    assert all(0 <= score <= 1 for _, score in got.values()) and got[15][0] in ("en", "fr")


def test_languages_of_long_texts_and_none(spark):
    """A language whose texts are all long is learned too; no documents and no languages give defined results."""
    rows = [(1, "the cat and the dog " * 2000, "en"), (2, "le chat et le chien " * 3, "fr"), (3, "the dog", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs)
    assert {i: row[0] for i, row in by_id(predict_language(docs, model)).items()} == {1: "en", 2: "fr", 3: "en"}
    assert predict_language(docs.limit(0), model).collect() == []
    assert by_id(predict_language(docs, learn_languages(docs.limit(0))))[1] == ("und", 0.0)


def test_quality_of_held_out_texts(spark, tables_root):
    tables = f"{tables_root}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = document_quality(spark, tables).join(labels, "doc_id").filter("held_out and quality is not null").collect()
    assert np.mean([row.quality == row.predicted for row in rows]) > 0.95


def test_quality_of_odd_texts(spark):
    network = train_network([b"calm words in a row", b"LOUD!! NOISE!!"] * 8, [1, 0] * 8)
    got = by_id(score_quality(documents(spark, [None, "", "a", "x" * 100_000]), network))
    assert len(got) == 4 and got[0] == got[3] and all(0 <= row[0] <= 1 for row in got.values())


def test_quality_without_labelled_texts(spark):
    docs, labels = documents(spark, [None, "a", "x" * 9000]), "doc_id long, quality int"
    for rows in ([], [(6, 1)], [(3, None)]):
        network = learn_quality(docs, spark.createDataFrame(rows, labels))
        assert set(by_id(score_quality(docs, network)).values()) == {(0.5, 1)}


def test_mix_meets_its_targets(spark):
    table = documents(spark, TEXTS * 4)
    got = {row.doc_id: row for row in mix_sources(table, block_words=50, depth=3).collect()}
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for row in table.collect():
        mixed = got[row.doc_id]
        assert mixed.size == len((row.text or "").split()) and len(mixed.copies) <= 2
        taken[row.source] += mixed.size * len(mixed.copies)
        size[row.source] += mixed.size
        target[row.source] = mixed.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source, words in taken.items():
        assert target[source] <= 2 * size[source] and abs(words - target[source]) <= 150
    shards = [copy.shard for row in got.values() for copy in row.copies]
    assert set(shards) == set(range(8)) and max(np.bincount(shards)) < 3 * min(np.bincount(shards))
    again = {row.doc_id: row for row in mix_sources(table.repartition(5), block_words=50, depth=3).collect()}
    assert again == got
    assert mix_sources(table.limit(0)).collect() == []


def test_neighbouring_keys_are_neighbouring_cells():
    cells = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(1500, 12)).round(3)
    vectors[100:160] = vectors[100]
    rows = [(i, vector.tolist(), "x") for i, vector in enumerate(vectors)]
    odd = [(9000, None, ""), (9100, [0.0] * 12, ""), (9200, [1.0], ""), (9300, [None] + [1.0] * 11, ""),
           (9400, [float("nan")] + [1.0] * 11, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, query string")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0, window=256).collect()
    hits = 0
    for query in range(0, 1500, 50):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10].tolist()
        answer = [row for row in found if row.query_id == query]
        assert [row["rank"] for row in answer] == list(range(1, 11))
        assert all(row.score == pytest.approx(distance[row.vec_id]) for row in answer)
        hits += len({row.vec_id for row in answer} & set(best))
        if query in (100, 150):
            assert [row.vec_id for row in answer] == best
    assert len(found) == 300 and hits >= 270
    assert nearest_neighbours(table.limit(0), F.lit(True)).collect() == []


def test_every_copy_of_a_common_vector_is_answered(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 12))
    vectors[300:1300] = vectors[300]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[300:310], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in nearest_neighbours(table, F.col("vec_id") % 5 == 0, window=64).collect():
        found[row.query_id].append((row["rank"], row.vec_id, row.score))
    for query in range(300, 1300, 5):
        others = [i for i in range(300, 311) if i != query][:10]
        assert found[query] == [(place, other, 0.0) for place, other in enumerate(others, 1)]


def test_neighbours_within_a_dense_cluster(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(6000, 12))
    vectors[draw.permutation(6000)[:3000]] = draw.normal(size=12) + draw.normal(size=(3000, 12)) * 1e-5
    table = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for row in nearest_neighbours(table, F.col("vec_id") % 50 == 0, window=256).collect():
        found[row.query_id].add(row.vec_id)
    hits = []
    for query in range(0, 6000, 50):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        if np.median(np.sort(distance)[:100]) < 1e-3:
            hits.append(len(found[query] & set(np.argsort(distance)[1:11].tolist())))
    assert len(hits) > 40 and np.mean(hits) >= 9, np.mean(hits)


def test_search_widens_for_vectors_without_structure(spark):
    vectors = np.random.default_rng(4).random((8000, 32))
    table = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 80 == 0, window=128).collect()
    hits = 0
    for query in range(0, 8000, 80):
        best = np.argsort(((vectors - vectors[query]) ** 2).sum(axis=1))[1:11].tolist()
        hits += len({row.vec_id for row in found if row.query_id == query} & set(best))
    assert hits >= 900, hits


def test_pipeline_stages(spark, tables_root, out_dir):
    tables = f"{tables_root}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
        if name != "encoding":
            assert docs.columns == columns
        if name in ("quality", "exact_dedup", "near_dedup"):
            assert 0.7 * before < docs.count() < before
            before = docs.count()
    assert docs.columns == ["doc_id", "token_ids"] and docs.filter("size(token_ids) = 0").count() == 0


def test_stages_drop_copies_only_whatever_the_ids(spark):
    texts = [f"document {i} has " + " ".join(f"word{i}x{k}" for k in range(20)) for i in range(12)]
    rows = [(None if i < 4 else 7 if i < 8 else i, text, "en", "s") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[5], rows[11]], "doc_id long, text string, lang string, source string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect()), key=lambda row: row[1]) == sorted(rows, key=lambda row: row[1])
    mixed = corpus_pipeline.mix_to_weights(spark, spark.createDataFrame(rows, docs.schema), "").collect()
    assert 17 <= len(mixed) <= 19 and {row.text for row in mixed} == set(texts)


def test_stages_keep_columns_of_any_name_and_pass_on_nothing(spark):
    """Extra columns carry names that the stages might use themselves."""
    names = ["_row", "copy", "key", "document", "kept"]
    docs = documents(spark, [f"text number {i} " * 9 for i in range(9)]).withColumns({name: F.lit(name) for name in names})
    for name, stage in corpus_pipeline.STAGES[1:]:
        got = stage(spark, docs, "")
        assert stage(spark, docs.limit(0), "").collect() == []
        if name != "encoding":
            assert got.columns == docs.columns and got.filter(F.col("copy") == "copy").count() >= 9
