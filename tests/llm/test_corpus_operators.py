"""The corpus operators against brute force, on small made-up texts with odd rows among them."""

import base64
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from courselake.llm import bpe, licenses, line_runs, minhash, mixing, passages, quality, toxicity, vectors, warc
from courselake.llm.jobs import rank_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", " ", "\n\n", "a", "don't we'll 's 'stop ''s \t'd", "x" * 3000, "tab\t\tend  ", "é  ß 12³ 漢字 🙂🙂", "!?! ...\r\n  y"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up(n, seed=1):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_tokens_equal_the_tokenizer_library_and_decode_to_the_text(spark):
    with open(rank_file(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice(" \n\t'srevltmd.,!aZ9é²漢") for _ in range(rng.randint(1, 80))) for _ in range(300)]
    docs = documents(spark, texts).withColumnRenamed("n_chars", "ids")
    rows = bpe.decode(bpe.encode(docs, rank_file()), rank_file()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["data"]).decode() == text
        pieces = [library.decode_single_token_bytes(i) for i in row["ids"]]
        assert row["offsets"] == [sum(map(len, pieces[:k])) for k in range(len(pieces))]


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(5), list(ODD_TEXTS)
    for group in range(6):
        words = made_up(150, group).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randint(0, 12)):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.randrange(30))
            texts.append(" ".join(copy))
    sets = [set(zip(w, w[1:], w[2:])) if len(w) > 2 else ({tuple(w)} if w else set()) for w in (words_of((t or "").lower()) for t in texts)]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = documents(spark, texts)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in minhash.near_duplicates(docs, 3, 85).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + rng.normal(size=16) * 0.08).tolist(), i % 2) for i in range(400)]
    rows += [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, rows[0][1], None), (404, [1.0], 0), (405, [], 0)]
    found = {r["vec_id"]: r["n_links"] for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([v for _, v, _ in rows[:400]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.arange(400) % 2
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    exact = linked.sum(axis=1) - 1
    assert len(found) == len(rows) and not any(found[i] for i in range(400, 406))
    assert all(found[i] <= exact[i] for i in range(400))
    assert sum(found.values()) >= 0.9 * exact.sum() > 0


def test_links_of_a_group_with_a_third_of_many_rows_are_found(spark):
    rng, n, size, n_labels = np.random.default_rng(4), 100_000, 64, 200
    unit = rng.normal(size=(n, size))
    grouped = np.arange(n) % 3 == 0
    unit[grouped] = unit[0] + rng.normal(size=(grouped.sum(), size)) * 0.25
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.arange(n) % n_labels
    table = pa.table({"vec_id": np.arange(n), "embedding": pa.FixedSizeListArray.from_arrays(unit.ravel(), size).cast(pa.list_(pa.float64())), "label": labels})
    found = vectors.near_duplicate_vectors(spark.createDataFrame(table)).agg({"n_links": "sum"}).first()[0]
    exact = sum(int((unit[labels == k] @ unit[labels == k].T >= 0.93).sum()) for k in range(n_labels)) - n
    assert 0.9 * exact <= found <= exact and exact > n


def test_later_copies_of_line_runs_go(spark):
    texts = ["one\ntwo\nthree", "zero\none\n\ntwo\nfour", "two\nthree", None, "", "x" * 250, "y\n" + "x" * 250, "one\nthree"]
    docs = documents(spark, texts).withColumnRenamed("lang", "n_deleted")
    rows = {r["doc_id"]: (r["text"], r["n_deleted"]) for r in line_runs.drop_repeated_lines(docs).collect()}
    assert rows == {
        0: ("one\ntwo\nthree", 0), 1: ("zero\n\nfour", 2), 2: ("", 2), 3: (None, 0), 4: ("", 0),
        5: ("x" * 250, 0), 6: ("y", 1), 7: ("one\nthree", 0),
    }


def test_licenses_are_found_in_running_text(spark):
    notice = dict((t, n) for n, t in licenses.NOTICES)
    texts = [f"{made_up(60, i)} {t.upper()} {made_up(40, i)}" for i, t in enumerate(notice)] + [made_up(200), None, "", "license"]
    found = {(r["doc_id"], r["license"]) for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert found == set(enumerate(notice.values()))


def test_licenses_are_told_apart_by_version_and_name(spark):
    later = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0-only"},
        later.format("General Public License", "2"): {"GPL-2.0-or-later"},
        later.format("General Public License", "3"): {"GPL-3.0-or-later"},
        later.format("Lesser General Public License", "2.1"): {"LGPL-2.1-or-later"},
        later.format("General Public License", "7"): set(),
        later.format("General Public License", "3") + " " + later.format("Lesser General Public License", "3"): {"GPL-3.0-or-later", "LGPL-3.0-or-later"},
        licenses.BSD_2: {"BSD-2-Clause"},
        licenses.BSD_2 + licenses.BSD_3: {"BSD-3-Clause"},
    }
    found = {(r["doc_id"], r["license"]) for r in licenses.scan_licenses(documents(spark, [f"{made_up(40, 1)} {t} {made_up(40, 2)}" for t in texts])).collect()}
    assert found == {(i, name) for i, names in enumerate(texts.values()) for name in names}


def test_passages_are_found_with_their_first_document(spark):
    passage = made_up(60, 99)
    texts = [made_up(80, 1), f"{made_up(30, 2)} {passage} {made_up(9, 3)}", made_up(70, 4), f"{passage.upper()}\n{made_up(50, 5)}", made_up(80, 1), None, "", "a b"]
    found = {tuple(r) for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert found == {(3, 0, 60, 1, 30), (4, 0, 80, 0, 0)}


def test_later_copies_within_a_document_are_reported(spark):
    block, other = made_up(100, 50), made_up(60, 51)
    texts = [f"{made_up(20, 52)} {block} {made_up(20, 53)}", " ".join([made_up(10, 54), *[block] * 10, made_up(10, 55)]), f"{other} {made_up(30, 56)} {other}"]
    left = {i: [True] * len(words_of(t)) for i, t in enumerate(texts)}
    for row in passages.repeated_passages(documents(spark, texts)).collect():
        same = slice(row["first_start"], row["first_start"] + row["end"] - row["start"])
        assert words_of(texts[row["doc_id"]])[row["start"] : row["end"]] == words_of(texts[row["first_doc_id"]])[same]
        left[row["doc_id"]][row["start"] : row["end"]] = [False] * (row["end"] - row["start"])
    assert [sum(words) for words in left.values()] == [140, 20, 90]


def test_every_document_with_a_repeated_passage_is_found(spark):
    """Shared text around a common core: neighbours agree on too few words with the first document, but on 50 with others."""
    rng, texts = random.Random(11), [None, "", "w " * 400, "w " * 70]
    core, left, right = (made_up(n, seed).split() for n, seed in ((36, 7), (20, 8), (20, 9)))
    for i in range(60):
        before, after = rng.randint(0, 20), rng.randint(0, 20)
        shared = [*left[20 - before :], *core, *right[:after]]
        texts.append(" ".join([made_up(20, 100 + i), *core, made_up(25, 200 + i), *shared, made_up(20, 300 + i)]))
    first, expected = {}, set()
    for i, words in enumerate(map(words_of, texts)):
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), (i, at)) != (i, at):
                expected.add((i, at, first[tuple(words[at : at + 50])]))
    found = passages.repeated_passages(documents(spark, texts)).collect()
    for row in found:
        same = slice(row["first_start"], row["first_start"] + row["end"] - row["start"])
        assert words_of(texts[row["doc_id"]])[row["start"] : row["end"]] == words_of(texts[row["first_doc_id"]])[same]
    assert {i for i, _, _ in expected} == {r["doc_id"] for r in found}
    plain = {(i, at) for i, at, _ in expected if i > 3}
    assert plain == {(r["doc_id"], at) for r in found if r["doc_id"] > 3 for at in range(r["start"], r["end"] - 49)}


def test_mix_meets_each_budget_and_repeats(spark):
    docs = documents(spark, [None, ""] + [made_up(5 + i % 40, i) for i in range(600)])
    plan = mixing.mix_plan(docs).collect()
    assert sorted(plan) == sorted(mixing.mix_plan(docs.repartition(7)).collect())
    sources = {r["source"] for r in plan}
    assert sum({r["source"]: r["target"] for r in plan}.values()) == pytest.approx(sum(r["size"] for r in plan))
    for source in sources:
        own = [r for r in plan if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
        assert own[0]["target"] <= 3 * own[0]["source_size"]
    assert mixing.mix_sources(docs).count() == sum(r["copies"] for r in plan)
    assert mixing.mix_plan(docs.limit(0)).count() == 0


def test_quality_counts(spark):
    good = "the cat and the dog of this house " + made_up(60) + " is in the garden"
    texts = [None, "", good, "a b c a b c " * 20, "x#$ | " * 60]
    rows = {r["doc_id"]: r for r in quality.score_quality(documents(spark, texts)).collect()}
    assert [rows[i]["kept"] for i in range(5)] == [False, False, True, False, False]
    assert (rows[3]["n_words"], rows[3]["n_repeat_words"], rows[4]["n_symbols"]) == (120, 120, 180)


def test_archives_return_every_payload_once(spark, tmp_path):
    html = ["<p>a</p>", None, "", "<p>\r\n\r\nWARC/1.1</p>", "<p>a</p>", "é" * 5000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_warc(pages, str(tmp_path / "archive"))
    records = warc.read_warc(spark, str(tmp_path / "archive"))
    rows = {r["record_id"]: r for r in records.collect()}
    first = {h or "": html.index(h) for h in reversed(html) if h}
    first[""] = 1
    for i, h in enumerate(html):
        row, data = rows[f"<urn:page:{i}>"], (h or "").encode()
        assert row["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row["record_type"] == ("response" if first[h or ""] == i else "revisit")
        assert row["payload"] is None if row["record_type"] == "revisit" else bytes(row["payload"]) == data
    assert records.filter("record_type = 'revisit'").count() == 3


def test_misspelled_insults_count_and_quoted_ones_hardly(spark):
    """Made-up sentences."""
    texts = ["You are an idiot.", "you stuipd fool, worthles", 'He said "idiot" and left.', "A calm day.", None, ""]
    lexicon = [toxicity.Term(t, 0.95) for t in ("idiot", "stupid", "worthless", "lowe*")]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(documents(spark, texts), lexicon).collect()}
    assert scores[0] > 0.7 and scores[1] > 0.7 and 0 < scores[2] < 0.7
    assert scores[3] == scores[4] == scores[5] == 0
    matcher = toxicity.Matcher([t.text for t in lexicon])
    assert matcher.find("worhtless") and matcher.find("lowest") and not matcher.find("ditto") and not matcher.find("low")


def test_learned_lexicon_catches_misspelled_insults(spark):
    """Made-up sentences."""
    sample = spark.createDataFrame([(i, "you idiot" if i % 2 else "a calm day", i % 2) for i in range(80)], "doc_id long, text string, toxic int")
    insults = ["what an idoit", "so stuipd", "these mroons", "an imbecille", "you basterd", "du trotel", "pure stuipdity"]
    calm = ["good morning", "the full moon", "an idiom", "aboutir", "a lower price", "stupendous"]
    for rows in (sample, sample.limit(0)):
        lexicon, known = toxicity.fit_lexicon(rows)
        scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(documents(spark, insults + calm), lexicon, known).collect()}
        assert [i for i, text in enumerate(insults + calm) if scores[i] >= 0.7] == list(range(len(insults)))
    matcher = toxicity.Matcher(["idiot", "idiot*"])
    assert matcher.find("idiot") == (0, "idiot") and matcher.find("idiotic") == (0, "idiot*") and matcher.find("idoit")[0] == 1


@pytest.mark.parametrize(
    ("text", "reported"),
    [
        ("you're an idiot, don't say another word", False),
        ("l'autre dit que l'idiot d'ici n'a qu'un mot", False),
        ("l’autre dit que l’idiot d’ici n’a qu’un mot", False),
        ('he said "hello", you idiot, and "bye"', False),
        ("il dit « bon » idiot « oui »", False),
        ("he said 'idiot' and left", True),
        ("he said 'you're an idiot, aren't you?' and left", True),
        ('"what an idiot!" she wrote', True),
        ("er sagte „du idiot“ und ging", True),
        ("er sagte »idiot« und ging", True),
        ("il a dit « quel idiot » hier", True),
        ("she said ‘idiot’ and “no”", True),
    ],
)
def test_apostrophes_are_no_quotation_marks(text, reported):
    """Made-up sentences."""
    at = text.index("idiot")
    assert toxicity.is_reported(text, at, at + 5) == reported


def test_held_out_labels_are_predicted(spark):
    from courselake.llm.jobs import toxicity_scores
    from courselake.sources.tables import read_table

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    english = read_table(spark, root, "labels").join(read_table(spark, root, "documents").filter("lang = 'en'").select("doc_id"), "doc_id")
    rows = toxicity_scores(spark, root).filter("held_out").join(english, "doc_id").select("predicted", "toxic").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in rows]) > 0.97
