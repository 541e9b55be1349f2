"""Every operator and pipeline stage on empty tables, NULLs, repeated rows and columns whose names clash; all rows are made up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from finplan.llm import decontamination, language_id, nearest, packing, quality, secrets, simhash, token_files, toxicity, warc
from finplan.plans.storage import run_folder

PASSAGE = "which of these seven small rivers runs north from the old stone bridge to the sea"
#: Names that the operators use for columns of their own.
CLASHING = (
    "label score spans row kind start end fingerprint component_id n first_id n_words hits n_hit n_items items contaminated "
    "length ids doc_tokens sequence_id offset bucket file document tokens lang_pred perplexity threshold keep digest node a b"
).split()
TEXTS = {
    1: "a calm and pleasant text about rivers and bridges in spring",
    2: "a calm and pleasant text about rivers and bridges in spring",  # a copy
    3: PASSAGE,
    4: "the password = hunter2hunter2 is in here with some more words",  # an invented credential
    5: None,
    6: "",
    7: "you zorgish fribble go away you zorgish fribble",  # invented abuse
    8: "漢字 🙂 ünï",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "aa" if i % 2 else None, None, None if t is None else len(t)) for i, t in TEXTS.items()]
    rows += [rows[3], (None, "a row without an id but with words of its own", None, "s", 1), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *(F.lit(f"own {name}").alias(name) for name in CLASHING))


@pytest.fixture(scope="module")
def root(spark, docs, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{root}/documents.parquet")
    benchmark = [("q1", PASSAGE), ("q2", None), (None, "zz"), ("q3", "")]
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    # Enough labelled rows to learn the invented terms from.
    labels = [(i, 1, int(i == 7)) for i in TEXTS] + [(99, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def own_columns(rows):
    """Rows as they are, with NULLs, to compare as bags."""
    return Counter(tuple(r) for r in rows.collect())


def test_stages_keep_all_columns_of_what_stays(spark, docs, root):
    before = own_columns(docs)
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, root)
        assert after.columns == docs.columns, name
        assert not own_columns(after) - before, name
    ids = lambda stage: sorted(r.doc_id or 0 for r in stage(spark, docs, root).select("doc_id").collect())
    assert ids(corpus_pipeline.drop_near_duplicates) == [0, 0, 1, 3, 4, 4, 5, 7, 8]  # 5 and 6 have no words
    assert ids(corpus_pipeline.drop_contaminated) == [0, 0, 1, 2, 4, 4, 5, 6, 7, 8]


def test_redaction_changes_secrets_alone(spark, docs, root):
    after = corpus_pipeline.redact_secrets(spark, docs, root)
    assert after.columns == docs.columns and after.count() == docs.count()
    texts = {r.doc_id: r.text for r in after.where("doc_id is not null").collect()}
    assert "hunter2" not in texts[4] and texts[4].endswith("is in here with some more words")
    assert {i: t for i, t in texts.items() if i != 4} == {i: t for i, t in TEXTS.items() if i != 4}


def test_the_pipeline_runs_on_odd_and_on_empty_documents(spark, docs, root, tmp_path):
    packed = corpus_pipeline.run(spark, root)
    assert {3, 2, 6} & {r.doc_id for r in packed.collect()} == set()
    for table in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{root}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_operators_take_any_table(spark, docs, root, empty):
    rows = docs.limit(0) if empty else docs
    benchmark, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("benchmark", "labels"))
    where, end = token_files.write_token_files(rows, run_folder(spark, "token_files"))
    one_row_each = [
        language_id.identify(rows, language_id.learn(rows)),
        token_files.count_tokens(where, end),
        quality.rate_quality(rows, labels.where("quality = 1")),
        simhash.near_duplicates(rows),
        toxicity.score_toxicity(rows, toxicity.learn_from_labels(rows, labels)),
        decontamination.contamination(decontamination.find_benchmark_passages(rows, benchmark)),
        decontamination.find_benchmark_passages(rows, benchmark.limit(0)),
        secrets.find_secrets(rows),
        warc.read_archives(warc.write_archives(warc.with_references(rows, "doc_id", "source", "text"), run_folder(spark, "archives"), "2026-01-01T00:00:00Z")),
    ]
    for found in one_row_each:
        assert len(found.collect()) == rows.count(), found.columns
    assert packing.pack(rows).agg(F.countDistinct("doc_id")).first()[0] == (0 if empty else len(TEXTS))


def test_vectors_with_gaps_and_clashing_names(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (None, [1.0, 1.0]), (7, [1.0]), (8, [0.0, 2.0])]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    rows = rows.select("*", *(F.lit("own").alias(name) for name in ("id", "v", "q", "score", "rank", "shard", "ids")))
    found = nearest.nearest(rows, rows.where("vec_id = 0")).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, 1, 1, 1.0), (0, 2, 8, 0.0)]
    assert nearest.nearest(rows.limit(0), rows.limit(0)).count() == 0
