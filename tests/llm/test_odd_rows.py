"""Every text-corpus operator and pipeline stage on odd tables: nulls, repeats, clashing columns, no rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import decontamination, disclosure, language_id, license_scan, manifest, mixing, packing, quality_fm, quality_rules, repeated_passages, simhash, token_alignment, warc_derivatives

# Columns named like those that the operators add, in various cases.
CLASHES = ["Score", "lang_pred", "n_words", "kept", "labels", "fingerprint", "component_id", "spans", "size", "target", "taken", "items", "row", "n_bytes"]
# Texts, the address and the name are made up for these tests.
LONG = "Anna wrote to anna@mail.example about seven quiet rivers. " * 1000
TEXTS = [None, "", "\n \t", "5 5 5", LONG, "same words in the same order, twice over", "same words in the same order, twice over", "é\U0001f600" * 40, "x" * 70_000]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, None, None) for i, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.select("*", *[F.lit("clash").alias(c) for c in CLASHES])


@pytest.fixture(scope="module")
def benchmark_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("benchmark")
    spark.createDataFrame([(None, "an item without an id"), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def operators(documents):
    """Each operator's result on ``documents``, by name."""
    spark = documents.sparkSession
    labels = spark.createDataFrame([(5, None), (4, 1), (7, 0)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(None, "same words"), (2, None)], "item_id long, text string")
    yield "language", language_id.identify_languages(documents, language_id.fit_language_model(documents))
    yield "personal data", disclosure.find_personal_data(documents)
    yield "masked", disclosure.sanitise(documents)
    yield "quality rules", quality_rules.apply_quality_rules(documents, quality_rules.fit_quality_model(documents, labels))
    yield "near duplicates", simhash.near_duplicate_groups(documents)
    yield "repeated passages", repeated_passages.remove_repeated_passages(documents)
    yield "mix", mixing.mix_sources(documents)
    yield "licences", license_scan.scan_licenses(documents)
    yield "quality score", quality_fm.score_quality(documents, quality_fm.fit_factorisation_machine(documents, labels))
    yield "alignment", token_alignment.align_tokenizers(documents)
    yield "manifest", manifest.prove_documents(documents.select("doc_id", "source", manifest.row_digest("doc_id", "text").alias("leaf")))
    yield "packing", packing.pack_pieces(packing.token_pieces(documents, capacity=1 << 20), 1 << 20)
    yield "benchmark", decontamination.find_benchmark_passages(documents, benchmark)


def test_one_result_row_for_each_odd_document(odd):
    for name, found in operators(odd):
        assert sorted(r.doc_id for r in found.select("doc_id").collect()) == list(range(len(TEXTS))), name
        assert len({c.lower() for c in found.columns}) == len(found.columns), name


def test_tables_without_rows_give_no_rows(odd):
    for name, found in operators(odd.where("doc_id < 0")):
        assert found.count() == 0, name
    pages = odd.sparkSession.createDataFrame([], "page_id long, url string, html string")
    assert warc_derivatives.derive_records(warc_derivatives.responses_of_pages(pages), carry=["page_id"]).count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=lambda x: x if isinstance(x, str) else "")
def test_stages_take_odd_and_empty_tables(spark, odd, benchmark_folder, name, stage):
    kept = stage(spark, odd, benchmark_folder)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert ids <= set(range(len(TEXTS)))
    assert kept.columns[: len(odd.columns)] == odd.columns
    assert stage(spark, odd.where("doc_id < 0"), benchmark_folder).count() == 0


def test_a_long_text_is_masked_to_its_end(odd):
    text = disclosure.sanitise(odd).where("doc_id = 4").first().text
    assert text.count("[EMAIL]") == 1000 and "@" not in text
