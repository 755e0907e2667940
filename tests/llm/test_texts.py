"""Quality rules, encoding, packing, pseudonyms and toxicity on small rows. All texts are made up."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from sheetfold.llm.line_quality import judge, keep_good
from sheetfold.llm.packing import pack_documents
from sheetfold.llm.pseudonyms import pseudonymise
from sheetfold.llm.token_ids import read_ranks, round_trip
from sheetfold.llm.toxicity import ClauseGrammar, score_toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"
ODD = [
    None, "", " ", "  a", "a  b \n\n c\t\td ", "aaaaaaa aaaaaa " * 9, "日本語 テキスト　x", "x\x1cy \x1c z", "é'll don't 12½ ²",
    "\xa0a\xa0 b", "\n", "🙂🙂 🙂", "ab\r\n  cd", " 's 's't", "one two three four five " * 300, "<|endoftext|> end",
]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "en", "h", 0, "x") for i, t in enumerate(ODD)], DOCS)


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_statistics_match_plain_python(odd):
    for r in judge(odd).collect():
        text = ODD[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_page_furniture_is_removed_and_copies_stay(spark):
    body = "a body of its own with number words {} and a few others besides {} to be long enough {}"
    rows = [(i, "Home | News | Contact us now\n" + body.format(*("qr"[i % 2] * (i + 1) + "xyz"[k] for k in range(3))), "en", "h", 0, "") for i in range(30)]
    rows += [(100 + i, f"Home | News | Contact us now\nshort {'s' * i}", "en", "h", 0, "") for i in range(5)]
    copy = "first line of a copied document, long enough to stay\nsecond line of the same copied document"
    rows += [(200 + i, copy, "en", "h", 0, "") for i in range(40)]
    kept = {r["doc_id"]: r["text"] for r in keep_good(spark.createDataFrame(rows, DOCS), max_docs=20).collect()}
    assert kept.keys() == set(range(30)) | set(range(200, 240))
    assert all("Contact" not in kept[i] for i in range(30)) and kept[200] == copy


def test_long_footers_are_removed_beside_many_copies(spark):
    footer = "About this site\nTerms of use and privacy\nAll rights reserved"
    page = "page {0} has words of its own {0} and goes on for a while {0} until it is long enough\n" + footer
    rows = [(i, page.format("v" * (i + 1)), "en", "h", 0, "") for i in range(30)]
    rows += [(100 + i, page.format("copied"), "en", "h", 0, "") for i in range(200)]
    kept = {r["doc_id"]: r["text"] for r in keep_good(spark.createDataFrame(rows, DOCS), max_docs=20).collect()}
    assert len(kept) == 230 and all("\n" not in text for text in kept.values())


def test_repetitions_inside_a_document_count_once(spark):
    log = "\n".join(f"entry {'e' * i}\nchecked and found in order" for i in range(1, 60))
    rows = [(1, log, "en", "h", 0, ""), (2, "a short note on the state of the old machine\nchecked and found in order", "en", "h", 0, "")]
    found = {r["doc_id"]: r for r in judge(spark.createDataFrame(rows, DOCS), max_docs=20).collect()}
    assert found[1]["frequent_words"] == found[2]["frequent_words"] == 0 and found[2]["kept"]


def test_token_round_trip_matches_the_library(odd):
    with open(_vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoding = tiktoken.Encoding("t", pat_str=SPLIT, mergeable_ranks=read_ranks(file.read()), special_tokens={})
    for r in round_trip(odd, _vocabulary("byte_bpe_multi_50k.tiktoken")).collect():
        text = ODD[r["doc_id"]] or ""
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_packed_sequences_hold_every_token_once(odd):
    capacity = 64
    tokenizer = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = [r.asDict() for r in pack_documents(odd, _vocabulary("byte_bpe_50k.json"), capacity).collect()]
    total = 0
    for i, text in enumerate(ODD):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(-(-len(ids) // capacity)))
        at = 0
        for r in pieces:
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
        total += at
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= capacity and len(sequences) <= -(-total // capacity) + 1


def test_pseudonyms_keep_format_and_links(spark):
    values = ["4111 1111 1111 1111", "2024-02-29", "31.12.1999", "192.168.1.77", "+1 (578) 555-6437", "someone.else@mail.example.com"]
    rows = [(1, " and ".join(values), "", "", 0, ""), (2, f"again {values[0]}, {values[4]}", "", "", 0, ""), (3, None, "", "", 0, ""),
            (4, "", "", "", 0, ""), (5, "version 4.0, 30.02.2020 and 999.1.1.1", "", "", 0, "")]
    found = {r["doc_id"]: r for r in pseudonymise(spark.createDataFrame(rows, DOCS), "key").collect()}
    new = found[1]["text"].split(" and ")
    assert found[1]["n_values"] == 6 and not set(new) & set(values)
    shape = [re.sub(r"\d", "9", v) for v in values]
    assert [re.sub(r"\d", "9", v) for v in (new[0], new[1], new[2], new[4])] == [shape[0], shape[1], shape[2], shape[4]]
    digits = [int(c) for c in new[0] if c.isdigit()]
    assert sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert all(int(x) < 256 for x in new[3].split("."))
    assert found[2]["text"] == f"again {new[0]}, {new[4]}"
    assert found[3]["text"] is None and found[4]["text"] == "" and found[5]["text"] == rows[4][1]
    dates = spark.createDataFrame([(i, f"{1900 + i // 300}-0{1 + i % 9}-{10 + i % 18}", "", "", 0, "") for i in range(900)], DOCS)
    before = {r["text"] for r in dates.collect()}
    assert len({r["text"] for r in pseudonymise(dates, "key").collect()}) == len(before)


def test_long_values_keep_their_length_and_numbers_their_validity(spark):
    # All values are made up or published examples.
    hexadecimal, name = "0123456789abcdef" * 625, "a" * 300
    texts = [
        hexadecimal, "7" * 38, f"{name}@mail.example.com", "978-3-16-148410-0", "order 1234567890123456", "078-05-1120",
        "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "DE89370400440532013001", "4111111111111111",
    ]
    rows = [(i, t, "", "", 0, "") for i, t in enumerate(texts)]
    found = [(r["text"], r["n_values"]) for r in pseudonymise(spark.createDataFrame(rows, DOCS), "key").orderBy("doc_id").collect()]
    new = [t for t, _ in found]
    assert [len(t) for t in new] == [len(t) for t in texts]
    stay = {3, 4, 8}
    assert [n for _, n in found] == [int(i not in stay) for i in range(len(texts))]
    assert all((new[i] == texts[i]) == (i in stay) for i in range(len(texts)))
    assert new[1].isdigit() and re.fullmatch(r"\d{3}-\d\d-\d{4}", new[5]) and re.fullmatch("[0-9a-f]+", new[0])
    for i in (6, 7):
        account = new[i].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1 and new[i][:2] == texts[i][:2]


@pytest.mark.parametrize(
    ("text", "kind"),  # 0 negated or reported, 1 insult with target, 2 insult alone, 3 threat with target
    [
        ("you are a blorkhead", 1), ("what a blorkhead", 2), ("you aren't a blorkhead", 0), ("you aren’t a blorkhead", 0),
        ("she wrote: you are a blorkhead", 0), ("she said, well, you are a blorkhead", 0), ("she wrote it. you are a blorkhead", 1),
        ("that is not so, you are a blorkhead", 1), ("you're a blorkhead", 1), ("they killed them", 3), ("he kills", 3),
        ("don't beat them", 0), ("killing time", None), ("", None),
    ],
)
def test_clauses_know_negation_and_reported_speech(text, kind):
    counts = ClauseGrammar({"blork": 4.0}).features(text)[:-1]
    assert [k for k, n in enumerate(counts) if n] == ([] if kind is None else [kind])


def test_toxicity_learns_insults_and_finds_them_in_held_out_texts(spark):
    plain = ["the weather was fine today", "we read a long report", "trains run on time here", "dinner is ready at eight"]
    toxic = ["you are a blorkish fool", "what a blorkhead, she is", "they are blorkish. all of them"]
    rows = [(i, f"{plain[i % 4]}. {toxic[i % 3] if i % 3 == 0 else plain[(i + 1) % 4]}, number {i}", "", "", 0, "") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0), 1) for i in range(600)] + [(0, None, 0)], "doc_id long, toxic int, quality int")
    docs = spark.createDataFrame(rows + [(9000, None, "", "", 0, ""), (9001, "", "", "", 0, "")], DOCS)
    found = {r["doc_id"]: r for r in score_toxicity(docs, labels).collect()}
    assert len(found) == 602 and all(found[i]["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i in found)
    assert all(found[i]["predicted"] == int(i % 3 == 0) for i in range(600)) and found[9000]["predicted"] == found[9001]["predicted"] == 0
    assert {r["score"] for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
