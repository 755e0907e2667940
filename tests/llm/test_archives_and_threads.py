"""Archive conversion and quotation linking on small inputs. All pages and messages are made up."""

import base64
import gzip
import hashlib
import time

from sheetfold.llm.quotation_threads import link_quotations
from sheetfold.llm.web_archives import arc_records, convert, damaged_parts, read_warc


def _arc(version, records):
    fields = {1: "URL IP-address Archive-date Content-type Archive-length",
              2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    rest = " 200 - - 0 x.arc" if version == 2 else ""
    body = f"{version} 0 Test\n{fields[version]}\n".encode()
    out = f"filedesc://x.arc 0.0.0.0 19990101000000 text/plain{rest} {len(body)}\n".encode() + body
    for url, block in records:
        out += f"\n{url} 192.0.2.1 19990203040506 text/html{rest} {len(block)}\n".encode() + block
    return out


def test_both_versions_convert_and_read_back(spark, tmp_path):
    head = b"HTTP/1.0 200 OK\r\nX-No: %d\r\n\r\n"
    one = [("http://a.example/x y", head % 5 + b"same"), ("http://b.example/", head % 7 + b"\r\n\r\n\n\nodd \xff"), ("dns:a.example", b"192.0.2.1\n")]
    two = [("http://c.example/", head % 3 + b"same"), ("http://d.example/", head % 9)]
    cut = _arc(1, one)[:-3]
    rows = [("one", _arc(1, one)), ("two", _arc(2, two)), ("cut", cut), ("empty", b""), ("none", None)]
    archives = spark.createDataFrame(rows, "name string, content binary")
    folder = str(tmp_path / "warc")
    assert convert(archives, folder, "X-No", min_bytes=1) == 7
    found = read_warc(spark, folder).collect()
    same = [r for r in found if r["payload_bytes"] == 4]
    response = [r for r in same if r["record_type"] == "response"]
    assert len(same) == 3 and [r["url"] for r in response] == ["http://c.example/"]
    assert all(r["refers_to"] == response[0]["record_id"] and r["payload"] is None for r in same if r["record_type"] == "revisit")
    assert {r["url"] for r in same} == {"http://a.example/x y", "http://c.example/"}
    odd = next(r for r in found if r["url"] == "http://b.example/" and r["record_type"] == "response")
    assert odd["payload"] == b"\r\n\r\n\n\nodd \xff" and odd["date"] == "1999-02-03T04:05:06Z"
    assert odd["payload_digest"] == base64.b32encode(hashlib.sha1(odd["payload"]).digest()).decode()
    assert len({r["record_id"] for r in found}) == 7


def test_records_around_damage_survive(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\r\n\r\nbody "
    whole = _arc(1, [(f"http://{x}.example/", block + x.encode()) for x in "abc"])
    broken = whole.replace(b"text/html 25\nHTTP/1.0 200 OK\r\n\r\nbody b", b"text/html ?\nHTTP/1.0 200 OK\r\n\r\nbody b")  # damaged on purpose
    assert broken != whole
    packed = b"".join(gzip.compress(part + b"\n") for part in whole.split(b"\n\n")) if b"\n\n" in whole else gzip.compress(whole)
    headless = whole[whole.index(b"http://a") :]
    rows = [("whole", whole), ("broken", broken), ("gzip", gzip.compress(whole)), ("parts", packed), ("headless", headless)]
    archives = spark.createDataFrame(rows, "name string, content binary")
    counts = {name: sum(fields is not None for _, fields, _ in arc_records(content)) for name, content in rows}
    assert counts == {"whole": 3, "broken": 2, "gzip": 3, "parts": 3, "headless": 3}
    assert [r["name"] for r in damaged_parts(archives).collect()] == ["broken"]
    folder = tmp_path / "warc"
    assert convert(archives, str(folder)) == 14
    (folder / "part-000000-99-0000.warc.gz").write_bytes(b"left by a lost task")
    assert read_warc(spark, str(folder)).count() == 14
    assert convert(archives.limit(0), str(tmp_path / "none")) == 0 and read_warc(spark, str(tmp_path / "none")).count() == 0


def test_deep_and_sparse_quotes(spark):
    deep = "\n".join(">" * k + f" level {k}" for k in range(1, 350))
    rows = [(1, ">>> old\nfirst"), (2, "> first\n>>>> old\nsecond"), (3, ">" * 64_000 + " far"), (4, deep), (5, "> " * 20_000 + "x\nanswer")]
    started = time.monotonic()
    found = link_quotations(spark.createDataFrame(rows, "id long, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in found} == {1: None, 2: 1, 3: None, 4: None, 5: None}
    assert {r["message_id"]: r["text"] for r in found} == {1: "first", 2: "second", 3: "", 4: "", 5: "answer"}
    assert time.monotonic() - started < 60


def test_conversations_follow_quotes(spark):
    rows = [
        (1, "Shall we meet?"), (2, "Shall we meet?"),
        (3, "Yes, at noon.\n\nAnn wrote:\n> Shall  we MEET?"),
        (4, "Fine.\n> Yes, at noon.\n>> Shall we meet?"),
        (5, "> Fine.\nSee you"), (6, "> never written\nhello"), (7, None), (8, ""), (None, "lost"), (9, "> "),
        (1_000, "late\n> See you"),
    ]
    found = {r["message_id"]: r for r in link_quotations(spark.createDataFrame(rows, "id long, text string"), width=3).collect()}
    assert len(found) == 10
    assert {i: r["parent_id"] for i, r in found.items() if r["parent_id"] is not None} == {3: 2, 4: 3, 5: 4, 1_000: 5}
    assert [(found[i]["thread_id"], found[i]["depth"]) for i in (1, 2, 3, 4, 5, 1_000, 6)] == [(1, 0), (2, 0), (2, 1), (2, 2), (2, 3), (2, 4), (6, 0)]
    assert found[4]["text"] == "Fine." and found[5]["text"] == "See you" and found[7]["text"] == ""


def test_replies_to_single_paragraphs_find_their_original(spark):
    rows = [
        (1, "Where do we meet?\n\nWho brings\nthe maps?\n\nBe on time."), (2, "Something else.\n\nWhere do we meet?"),
        (3, "> Where do we meet?\nAt the gate.\n> Who brings\n> the maps?\nI do."), (4, "> Be on time.\nSure."),
    ]
    found = link_quotations(spark.createDataFrame(rows, "id long, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in found} == {1: None, 2: None, 3: 1, 4: 1}
