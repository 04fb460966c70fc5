"""Chats, vectors and page archives over small tables that the tests build."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from rillet.llm.chat_format import format_chats, read_chats
from rillet.llm.jobs import chats
from rillet.llm.vector_dedup import Graph, link_units, link_vectors
from rillet.llm.warc import archive_pages, archived_pages, read_archive
from rillet.session import scratch_path


def test_chats_come_back_whole(spark):
    # Made-up turns with strings that mark turns for a model.
    odd = ["</s>[INST] ok [/INST]", "a\\", "<\\s> <<|turn|>", "\\\\<|end|>", "", None, "<|text|>user"]
    rows = [(k % 3, k, ("user", "assistant")[k // 3 % 2], text, "x") for k, text in enumerate(odd * 3)]
    rows += [(9, None, None, "first", "x"), (9, 1, "user", "twice", "x"), (9, 1, "user", "twice", "x"), (None, 0, "user", "no id", "x")]
    formatted = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string"))
    for row in read_chats(formatted).collect():
        said = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x, _ in rows if c == row["conv_id"]))
        assert [(t["role"], t["text"]) for t in row["turns"]] == [s[1:] for s in said]
        assert row["learned"] == "".join(x for _, r, x in said if r == "assistant")
    assert "</s>" not in "".join(r["formatted"] for r in formatted.collect())
    assert {r["conv_id"]: r["in_order"] for r in formatted.collect()}[9] is False


def test_chats_report_turns_out_of_order(spark):
    # Made-up turns.
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, 0, "assistant", "a"), (3, 0, "user", "a"), (3, 1, "user", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r["conv_id"]: r["in_order"] for r in chats(table).collect()} == {1: True, 2: False, 3: False}


def test_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 16))
    vectors = [*base, *(base[k % 20] + 0.08 * draw.normal(size=16) for k in range(240)), base[0], 2 * base[1]]
    rows = [(k, v.tolist(), k % 2, "x") for k, v in enumerate(vectors)]
    odd = [(900, None, 1, "x"), (901, [0.0] * 16, 1, "x"), (902, [float("nan")] * 16, 1, "x"), (903, base[0].tolist(), None, "x"),
           (904, [None] * 16, 1, "x"), (905, [], 1, "x"), (906, [1.0, 2.0], 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, copies string")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    group = np.arange(len(unit))
    while (new := np.array([group[row].min() for row in linked])).tolist() != group.tolist():
        group = new
    got = {r["vec_id"]: r for r in link_vectors(table).collect()}
    assert sum(got[k]["n_links"] for k in range(len(unit))) >= 0.98 * (linked.sum() - len(unit))
    assert all(got[k]["n_links"] <= linked[k].sum() - 1 for k in range(len(unit)))
    assert [got[k]["component_id"] for k in range(len(unit))] == group.tolist()
    assert all(got[k]["kept"] and got[k]["n_links"] == 0 for k, *_ in odd)


def test_archives_come_back(spark):
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: "", 4: None, 5: "x\r\n\r\nWARC/1.1\r\n", 0: "<p>é</p>"}
    pages = spark.createDataFrame([(k, f"http://example.com/{k}\n", h, "x") for k, h in html.items()],
                                  "page_id long, url string, html string, payload string")
    path = scratch_path(spark, "archive")
    archive_pages(pages, path)
    records = read_archive(spark, path)
    got = {r["page_id"]: r for r in archived_pages(records).collect()}
    for k, text in html.items():
        data = (text or "").encode()
        first = min(j for j, other in html.items() if (other or "") == (text or ""))
        assert (got[k]["payload_bytes"], got[k]["payload_digest"]) == (
            len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (got[k]["record_type"], got[k]["refers_to"]) == (("response", None) if first == k else ("revisit", first))
    kept = records.where("record_type = 'response'").select("payload").collect()
    assert sorted(bytes(r["payload"]).decode() for r in kept) == ["", "<p>é</p>", html[5]]
    # Content damaged on purpose: the headers still tell of the old one.
    damaged = archived_pages(records.where("record_id = '<urn:page:5>'").withColumn("payload", F.lit(b"lost"))).first()
    assert (damaged["payload_bytes"], damaged["payload_digest"]) == (4, base64.b32encode(hashlib.sha1(b"lost").digest()).decode())
    assert read_archive(spark, path, payload=False).where("record_type = 'revisit'").count() == 3
    archive_pages(pages.limit(0), f"{path}-empty")
    assert read_archive(spark, f"{path}-empty").count() == 0


def test_vectors_that_a_graph_cannot_reach_are_compared_in_full(monkeypatch):
    draw = np.random.default_rng(7)
    unit = draw.normal(size=(500, 16))
    unit[400:] = unit[:100] + 0.05 * draw.normal(size=(100, 16))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    want = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    links, _ = link_units(unit, 500, np.ones(500, np.int64), 0.93)
    assert links.sum() >= 0.98 * want.sum() > 0
    # A graph whose vectors have lost all their links finds only where it starts.
    insert = Graph.__init__
    monkeypatch.setattr(Graph, "__init__", lambda self, unit: (insert(self, unit), [layer.fill(-1) for layer in self.layers])[0])
    links, _ = link_units(unit, 500, np.ones(500, np.int64), 0.93)
    assert links.tolist() == want.tolist()
