"""Text-corpus operators against plain Python versions, on small invented rows."""

from __future__ import annotations

import glob
import gzip
import hashlib
import re
import time

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from tidemark.llm import decontamination, disclosure, language_id, license_scan, mixing, quality_fm, quality_rules, repeated_passages, simhash, warc_derivatives

# All texts, addresses and numbers below are made up for these tests.
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards boil blue tea at noon"
TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    PASSAGE,
    PASSAGE + " today",
    "Ünïcödé line\nÜnïcödé line\n\nÜnïcödé line\r",
    "mail a.b@c.example.org.x_d@e.fr or 10.0.0.1 and 300.1.1.1.1, card 4111 1111 1111 1111, call +1 (212) 555-0100.",
    "All rights\nreserved. Licensed under CC BY-NC 4.0. " + "x y z " * 900,
    PASSAGE,
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "en", None if i % 4 == 3 else f"s{i % 4}", "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")


def empty(documents):
    return documents.where("doc_id < 0")


def lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_text_statistics(documents):
    model = quality_rules.fit_quality_model(documents, documents.sparkSession.createDataFrame([], "doc_id long, quality int"))
    for row in quality_rules.apply_quality_rules(documents, model).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        lines = [x for x in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    assert quality_rules.apply_quality_rules(empty(documents), model).count() == 0


def test_fingerprints_and_groups(documents):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(documents).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
        assert found[i].fingerprint % (1 << 64) == expected
    assert [found[i].component_id for i in (0, 1, 2, 9)] == [0, 0, 0, 4]
    assert simhash.near_duplicate_groups(empty(documents)).count() == 0


@pytest.mark.parametrize("max_bits", [3, 4, 9])
def test_links_connect_what_pairs_connect(spark, max_bits):
    base = [xxhash.xxh64_intdigest(str(i)) for i in range(40)]
    prints = sorted({b ^ sum(1 << (7 * k * (i + 1)) % 64 for k in range(step)) for i, b in enumerate(base) for step in range(0, 13, 3)})
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "id long, fingerprint long"), max_bits)
    component = {r.node: r.component for r in simhash.connected_components(links).collect()}
    label = list(range(len(prints)))
    for _ in prints:
        label = [min(label[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= max_bits) for i in range(len(prints))]
    assert [component.get(i, i) for i in range(len(prints))] == label


def test_benchmark_passages(spark, documents):
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, "Word"), (3, None), (4, "..."), (5, PASSAGE)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_benchmark_passages(documents, benchmark).collect()}
    assert (found[4].n_words, found[4].n_hit, found[4].items, found[4].contaminated) == (17, 17, ["1", "5"], True)
    assert (found[5].n_hit, found[3].items, found[0].n_words, found[0].contaminated) == (17, ["2"], 0, False)
    assert decontamination.find_benchmark_passages(documents, benchmark.where("item_id > 9")).where("n_hit > 0").count() == 0


def test_personal_data_spans(documents):
    text = TEXTS[7]
    found = {r.doc_id: r for r in disclosure.find_personal_data(documents).collect()}
    spans = [(s.kind, text[s.start : s.stop]) for s in found[7].spans]
    assert spans == [("email", "a.b@c.example.org.x"), ("email", "_d@e.fr"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]
    assert not found[0].spans and not found[4].spans
    masked = {r.doc_id: r.text for r in disclosure.sanitise(documents).collect()}
    assert masked[7] == "mail [EMAIL][EMAIL] or [IP] and 300.1.1.1.1, card [CARD], call [PHONE]."
    assert masked[0] is None and masked[4] == PASSAGE


def test_words_that_give_a_value_away(spark):
    # An invented name that only ever stands beside one invented address.
    fill = ["apples", "pears", "plums", "grapes", "melons", "cherries"]
    rows = [(i, f"We bought {f}. Zebrowski at z@mail.example sold {f}.") for i, f in enumerate(fill)] + [(i, f"We bought {fill[i % 6]} at home.") for i in range(6, 60)]
    masked = {r.doc_id: r.text for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "Zebrowski" not in masked[0] and "bought apples" in masked[0] and masked[30] == rows[30][1]


def masked_texts(spark, texts):
    rows = list(enumerate(texts))
    return [r.text for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]


def test_a_name_beside_an_address_that_occurs_once(spark):
    # An invented name and address.
    masked = masked_texts(spark, ["We bought plums. Zebrowski at z@mail.example sold plums."] + [f"We bought and sold plums at home on day {i}." for i in range(59)])
    assert masked[0] == "We bought plums. [NAME] at [EMAIL] sold plums."


def test_copies_do_not_hide_a_name(spark):
    # An invented name that only ever stands beside one invented address; one of its texts has many copies.
    told = [f"We bought {f}. Zebrowski at z@mail.example sold {f}." for f in ("plums", "pears", "grapes")]
    other = [f"We bought and sold {f} at home on day {i}." for i in range(40) for f in ("plums", "pears", "grapes")]
    once, copied = masked_texts(spark, told + other), masked_texts(spark, told + other + told[:1] * 200)
    assert "Zebrowski" not in "".join(copied) and copied[: len(once)] == once


def test_a_name_is_masked_in_the_whole_text(spark):
    # An invented name and address, far apart in most places.
    far = "We bought and sold plums at home. " * 100
    text = f"Zebrowski at z@mail.example sold plums. {far}\u0130 met Zebrowski. {far}Zebrowski"
    masked = masked_texts(spark, [text] + [f"\u0130 met and bought and sold plums at home on day {i}." for i in range(59)])
    assert masked[0] == text.replace("z@mail.example", "[EMAIL]").replace("Zebrowski", "[NAME]")


def test_rare_words_beside_a_value_by_accident_stay(spark):
    # Invented names beside invented addresses, among words that occur once each and stand anywhere.
    def word(i):
        return "q" + "".join(chr(97 + int(d)) for d in str(i))

    texts = []
    for i in range(200):
        words = [word(100 * i + k) for k in range(100)]
        if i % 2:
            words.insert(37 * i % 100, f"Zeb{word(i)} at {i}z@mail.example")
        texts.append(" ".join(words))
    for before, after in zip(texts, masked_texts(spark, texts)):
        assert after == re.sub(r"Zeb\w+ at \S+", "[NAME] at [EMAIL]", before)


@pytest.mark.parametrize("tag", ["<a ", "<html ", "<title ", "<a href ", "<a href= ", "<script ", "<!--"])
def test_broken_pages_take_linear_time(tag):
    page = tag * (1_000_000 // len(tag))
    began = time.process_time()
    warc_derivatives.page_fields(page), warc_derivatives.page_text(page)
    assert time.process_time() - began < 1


def test_page_fields():
    page = "<HTML dir=ltr lang='de'><title>A &amp;\n b</title><a class=x href=/one>1</a><a>2</a><a HREF = \"/two?a&amp;b\">3</a><a href=/one>4</a>"
    assert warc_derivatives.page_fields(page).split("\r\n") == ["title: A & b", "language: de", "outlink: /one", "outlink: /two?a&b", ""]


def test_repeated_passages(documents):
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(documents).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(own) if s in seen for j in range(50)}
        seen.update(own)
        assert bytes(found[i].kept) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert found[i].n_removed == len(gone)


def test_mix_meets_targets(spark, documents):
    rows = [(i, "w " * (i % 7), "abc"[i % 3] if i % 10 else None) for i in range(300)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken: dict[tuple, int] = {}
    for r in mix:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
    assert all(abs(total - target) <= 1 for (_, target), total in taken.items())
    assert sum(taken.values()) == pytest.approx(1.5 * sum(r.size for r in mix), abs=4)
    words = sum(len(r.text.split()) for r in mixing.mixed_documents(documents).collect())
    assert words == sum(r.taken for r in mixing.mix_sources(documents).collect())
    assert mixing.mix_sources(empty(documents)).count() == 0


def test_license_scan(documents):
    found = {r.doc_id: r for r in license_scan.scan_licenses(documents).collect()}
    assert (found[8].places, found[8].phrase_labels, found[8].labels) == ([0, 5], ["cc-by", "reserved"], ["cc-by", "cc-by-nc", "reserved"])
    assert (found[0].n_words, found[0].places, found[4].score) == (0, [], 0.0)


#: The MIT licence from its grant to its end.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


@pytest.mark.parametrize("before", [0, 63, 200, 511, 1000])
def test_whole_licence_texts(spark, before):
    whole = license_scan.Template("whole-mit", MIT)
    words = MIT.split()
    texts = [MIT, " ".join(words[: len(words) // 2]), " ".join(words[5:])]
    rows = [(i, "filler " * before + t + " filler" * 300) for i, t in enumerate(texts)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices=[*license_scan.NOTICES, whole]).orderBy("doc_id").collect()
    assert len(words) > 150 and ["whole-mit" in r.labels for r in found] == [True, False, True] and found[0].score == 1.0


def test_web_archive_records(spark, scratch_dir):
    page = '<html lang="en"><title>A &amp; B</title><script>x="</p>"</script><p>One<b>two</b><p>Three <a href="/next">next</a><!-- open'
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, None, None)], "page_id long, url string, html string")
    records = warc_derivatives.derive_records(warc_derivatives.responses_of_pages(pages), carry=["page_id"])
    found = {(r.page_id, r.record_type): r for r in records.collect()}
    assert found[1, "conversion"].block == "A & B\nOnetwo\nThree next" and found[2, "conversion"].block == ""
    assert found[1, "metadata"].block == "title: A & B\r\nlanguage: en\r\noutlink: /next\r\n"
    assert found[1, "metadata"].refers_to == found[1, "conversion"].refers_to != found[2, "metadata"].refers_to
    warc_derivatives.write_warc(records, f"{scratch_dir}/warc")
    written = b"".join(gzip.open(f).read() for f in glob.glob(f"{scratch_dir}/warc/*.gz"))
    for r in found.values():
        start = written.index(f"WARC-Record-ID: {r.record_id}".encode())
        head, _, rest = written[start:].partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)$", head)[1])
        assert rest[: size + 4] == r.block.encode() + b"\r\n\r\n"


def test_held_out_accuracy(spark, small):
    languages = language_id.language_predictions_job(spark, small).where("held_out").join(spark.read.parquet(f"{small}/documents.parquet"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in languages) > 0.97 * len(languages)
    labels = spark.read.parquet(f"{small}/labels.parquet").where("quality is not null")
    scored = quality_fm.quality_scores_job(spark, small).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.quality == r.predicted for r in scored) > 0.95 * len(scored)


def test_texts_in_unknown_languages_are_dropped(spark, small):
    # Made-up sentences in languages that no row teaches.
    unknown = ["Вчера вечером мы долго гуляли по берегу реки.", "昨日の夜、私たちは川の岸を長い間歩きました。", "Eilen illalla kävelimme pitkään joen rannalla ja puhuimme vanhoista kirjoista."]
    known = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang")
    documents = known.union(spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(unknown)], known.schema))
    kept = {r.doc_id for r in corpus_pipeline.keep_identified(spark, documents, small).select("doc_id").collect()}
    assert kept == {r.doc_id for r in known.where(r"text rlike '\\p{L}'").collect()}


def test_models_without_labels(documents):
    labels = documents.sparkSession.createDataFrame([], "doc_id long, quality int")
    scores = quality_fm.score_quality(documents, quality_fm.fit_factorisation_machine(documents, labels)).collect()
    assert {r.score for r in scores} == {0.5}
    unknown = language_id.identify_languages(documents, language_id.fit_language_model(empty(documents))).collect()
    assert {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)}


def test_repeated_passages_of_texts_that_repeat_themselves(spark):
    # Texts made up for this test: runs, short periods, copies and passages cut at every place.
    base = "".join(chr(97 + (i * i * 7 + i // 3) % 26) for i in range(300))
    texts = ["-" * 120 + base[:90], "ab" * 70, base, "x" + "-" * 75 + "y", "ba" * 40 + base[40:95] + "é" * 60, base, base[100:149], base[100:150], "é" * 31 + base[7:200] + "ab" * 26]
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = text.encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(own) if s in seen for j in range(50)}
        seen.update(own)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        assert (bytes(found[i].kept), found[i].kept_sha256) == (kept, hashlib.sha256(kept).hexdigest())
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(data), len(gone), len([k for k in gone if k - 1 not in gone]))


def test_repeated_passages_keep_rows_whose_id_repeats(spark):
    other = "0123456789" * 9
    rows = [(1, PASSAGE), (2, PASSAGE), (2, PASSAGE), (2, other)]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in found) == [(1, PASSAGE, 0), (2, other, 0), (2, PASSAGE, len(PASSAGE)), (2, PASSAGE, len(PASSAGE))]


def test_few_places_of_a_text_are_ranked():
    data = np.random.default_rng(1).integers(97, 123, 100_000).astype(np.uint8)
    text, _, first, last = repeated_passages._anchors(data, np.array([0, 60_000, 60_049, 100_000]), 50)
    strings = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
    assert strings.tolist() == [*range(59_951), *range(60_049, 99_951)]
    assert set(text) == {0, 2} and len(first) < len(data) / 12
