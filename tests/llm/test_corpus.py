"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from admetrics.llm import chat, decontaminate, language, packing, quality, queries, rules, similar, token_counts, url_filter, warc, words
from admetrics.session import configure

DOCS = "doc_id long, text string"
ENGLISH = "the of and to in is that it was for on are with as his they at be this from".split()
GERMAN = "der die und das ist nicht ein eine auf mit sich des dem den von zu für auch wird bei".split()


def prose(seed: int, length: int, common: list[str] = ENGLISH) -> str:
    pick = random.Random(seed)
    parts = ["ka", "lo", "mi", "ner", "tas", "vu", "rit", "sol"]
    return " ".join(pick.choice(common) if pick.random() < 0.4 else "".join(pick.choices(parts, k=6)) for _ in range(length))


ODD = [(None, "a b"), (90, None), (91, ""), (92, " \n\t "), (93, "x" * 200_000), (94, "Ünï   漢字 'tis <|endoftext|> 5×6"), (94, "again")]


def frame(spark, rows, schema=DOCS):
    return configure(spark).createDataFrame(rows, schema)


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    path = queries.tokenizer_file("word_bpe_49k.json")
    rows = [(i, prose(i, 17 * i)) for i in range(60)] + ODD
    docs = frame(spark, rows).withColumn("length", F.lit("clash"))
    pieces = packing.pack_documents(docs, path, window=256).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for _, t in rows)
    texts, windows = {}, {}
    for p in pieces:
        if p["doc_id"] != 94:
            texts.setdefault(p["doc_id"], []).append(p)
        windows.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    by_id = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in rows if i != 94}
    for doc_id, own in texts.items():
        own.sort(key=lambda p: p["start"])
        assert np.concatenate([np.frombuffer(p["ids"], "<u4") for p in own]).tolist() == by_id[doc_id]
    assert texts.keys() == by_id.keys()
    assert sum(p["length"] for p in pieces) == sum(map(len, expected))
    for own in windows.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256 and (end & (end - 1) == 0 or end >= 250)
    assert packing.pack_documents(frame(spark, []), path).count() == 0


def test_best_fit_decreasing_takes_the_tightest_window():
    pick = random.Random(3)
    lengths = [pick.randint(1, 100) for _ in range(300)]
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
            rooms.append(min(fits) - length)
        else:
            rooms.append(100 - length)
    windows = packing.best_fit_decreasing(lengths, 100)
    assert sorted(100 - sum(lengths[i] for i in w) for w in windows) == sorted(rooms)


def test_texts_with_half_of_their_words_in_common_are_no_candidates(spark):
    shared = [prose(k, 100) for k in range(31)]
    rows = [(k, f"{shared[k]} {shared[k + 1]}") for k in range(30)]  # made-up chain: each text shares half with the next
    near = [(100, rows[0][1] + " end")]
    edges = similar.candidate_edges(similar.set_profiles(frame(spark, rows + near), 4, 85), 85)
    assert edges.count() == 1


def test_common_tokens_are_counted_over_all_texts(spark):
    rows = [(k, f"{prose(k, 30)} every text ends so") for k in range(40)] + ODD
    assert similar.token_counts(frame(spark, rows).repartition(3), 4).max() >= 40
    assert similar.token_counts(frame(spark, []), 4).max() == 0


def test_many_texts_are_cut_into_runs_of_words_at_once(monkeypatch):
    texts = [prose(k, 9) for k in range(500)] + ["", None, "a b", "so it goes " * 5]
    hashes = [block.hashes for text in texts for block in words.word_blocks(pa.array([text], pa.string()))]
    expected = [np.unique(words.shingles(own, 4)).tolist() for own in hashes]
    calls, cut = [], words.shingles
    monkeypatch.setattr(words, "shingles", lambda *args: calls.append(1) or cut(*args))
    assert [own.tolist() for own in similar._sets(pa.array(texts), 4)] == expected
    assert len(calls) < 10


@pytest.mark.parametrize("tile", [similar.TILE, 10])
def test_similar_documents_agree_with_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(similar, "TILE", tile)  # small tiles: the family spans many
    base = prose(1, 120).split()
    pick, rows = random.Random(5), []
    for i in range(90):  # a family of copies with a few words changed, larger than pairs are made for
        own = list(base)
        for _ in range(pick.randint(0, 5)):
            own[pick.randrange(120)] = f"w{pick.random()}"
        rows.append((i + 100, " ".join(own)))
    for i in range(60):  # shortened ones, of many sizes, that share passages with the family
        rows.append((i + 200, " ".join(base[i % 7:120 - i] + prose(3000 + i // 4, i % 4 * 8).split())))
    rows += [(i + 300, prose(1000 + i, 60)) for i in range(30)] + [(i + 400, prose(1000 + i, 60).upper()) for i in range(5)]
    rows += [(500, "a b"), (501, "A  b"), (502, None), (503, ""), (None, "a b")]
    found = {r[0]: (r[1], r[2]) for r in similar.similar_documents(frame(spark, rows).withColumn("node", F.lit(1))).collect()}
    sets = {}
    for doc_id, text in rows:
        w = (text or "").lower().split()
        sets[doc_id] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets if i is not None}
    for _ in range(len(label)):
        before = dict(label)
        for a in label:
            for b in label:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
        if before == label:
            break
    assert {i: c for i, (_, c) in found.items() if i is not None} == label
    assert all(found[i][0] == len(s) for i, s in sets.items()) and found[None][1] is None
    assert similar.similar_documents(frame(spark, [])).count() == 0


def test_rows_without_id_hide_no_links(spark):
    text = prose(1, 80)
    rows = [(None, text), (1, text), (2, text + " end")]
    found = similar.similar_documents(frame(spark, rows).coalesce(1)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {None: None, 1: 1, 2: 1}


def test_decontamination_finds_exact_and_reworded_passages_only(spark):
    items = [(i, prose(50 + i, 40)) for i in range(6)] + [(6, None), (7, "")]
    changed = items[1][1].split()
    for k in range(3, 40, 9):
        changed[k] = "other"
    docs = [(i, prose(500 + i, 300)) for i in range(40)]
    docs += [(100, f"{prose(7, 150)} {items[0][1].upper()} {prose(8, 90)}"), (101, f"{prose(9, 61)} {' '.join(changed)}")]
    rows = frame(spark, docs + ODD).withColumn("leaks", F.lit("clash"))
    reference = decontaminate.learn_reference(rows, frame(spark, items, "item_id long, text string"))
    found = decontaminate.find_leaks(rows, reference).where(F.size("leaks") > 0).select("doc_id", "leaks.item_id").collect()
    assert sorted((r[0], r[1]) for r in found) == [(100, [0]), (101, [1])]
    empty = decontaminate.learn_reference(rows, frame(spark, [], "item_id long, text string"))
    assert decontaminate.find_leaks(rows, empty).where(F.size("leaks") > 0).count() == 0


@pytest.mark.parametrize("every", [1, 3])
def test_decontamination_finds_passages_of_many_documents(spark, every):
    items = [(i, prose(50 + i, 40)) for i in range(3)]
    docs = [(i, f"{prose(500 + i, 70)} {items[0][1] if i % every == 0 else ''} {prose(900 + i, 50)}") for i in range(60)]
    docs.append((100, f"{items[1][1]} {items[0][1]} {items[2][1]}"))  # the frequent one amid rare ones
    rows = frame(spark, docs)
    reference = decontaminate.learn_reference(rows, frame(spark, items, "item_id long, text string"))
    found = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in decontaminate.find_leaks(rows, reference).collect()}
    assert found == {i: [0] if i % every == 0 else [] for i in range(60)} | {100: [0, 1, 2]}


def test_short_benchmark_items(spark):
    pick = random.Random(12)
    common = ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it"]
    prose = [" ".join(pick.choice(common) if pick.random() < 0.5 else f"w{pick.randrange(4000)}" for _ in range(300)) for _ in range(200)]
    few = [" ".join(pick.sample(common, k)) for k in range(3, 9)]
    items = few + [" ".join(f"w{pick.randrange(4000)}" if pick.random() < 0.6 else pick.choice(common) for _ in range(pick.randint(12, 40))) for _ in range(60)]
    rows = [(i, text) for i, text in enumerate(prose)]
    for k, item in enumerate(items):  # short items word for word, longer ones with a tenth of their words changed and one added
        own = item.split()
        if k >= len(few):
            for at in pick.sample(range(len(own)), len(own) // 10):
                own[at] = "changed"
            own.insert(len(own) // 2, "added")
        rows.append((1000 + k, " ".join([*prose[k].split()[:90], *own, *prose[k].split()[90:]])))
    benchmark = frame(spark, list(enumerate(items)), "item_id long, text string")
    docs = frame(spark, rows)
    found = {(r["doc_id"], leak["item_id"]) for r in decontaminate.find_leaks(docs, decontaminate.learn_reference(docs, benchmark)).collect() for leak in r["leaks"]}
    assert {(i, k) for i, k in found if k < len(few)} == {(i, k) for i, text in rows for k, item in enumerate(few) if f" {item} " in f" {text} "}
    longer = {(i, k) for i, k in found if k >= len(few)}
    planted = {(1000 + k, k) for k in range(len(few), len(items))}
    assert longer <= planted and len(longer) >= 0.9 * len(planted)


def test_longest_common_subsequence():
    pick = random.Random(2)
    for _ in range(50):
        a, b = ([pick.randrange(5) for _ in range(pick.randint(1, 20))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontaminate.common_subsequence(np.array(a), np.array(b)) == table[-1][-1]


def test_languages_fuse_text_and_origin(spark):
    rows = [(i, prose(i, 50, GERMAN if i % 2 else ENGLISH), "de-AT" if i % 2 else "en", f"https://h{i % 2}.example.{'de' if i % 2 else 'com'}/")
            for i in range(80)]
    rows += [(200, prose(9, 50, GERMAN), "en", None), (201, "сюда не входит ни один язык", None, None), (202, None, "de", None),
             (203, "lo", None, "http://h1.example.de/x"), (204, "$$ 12", None, None)]
    table = frame(spark, rows, "doc_id long, text string, lang string, url string").withColumn("language", F.lit("clash"))
    models = language.learn_languages(table.withColumnRenamed("lang", "declared"))
    found = {r["doc_id"]: r for r in language.identify_languages(table, models, "lang", "url").collect()}
    assert all(found[i]["language"] == ("de" if i % 2 else "en") and found[i]["accepted"] for i in range(80))
    assert found[200]["language"] == "de" and found[203]["language"] == "de"
    assert found[201]["language"] == "und" and not any(found[i]["accepted"] for i in (201, 202, 204))
    nothing = language.learn_languages(table.where("false").withColumnRenamed("lang", "declared"))
    assert language.identify_languages(table, nothing).where("accepted").count() == 0


def test_rare_languages_are_learned_beside_a_very_long_text(spark):
    rare = "ja on ei se että oli hän mutta kun niin myös sitä kuin joka ovat vain".split()
    rows = [(i, prose(i, 80, GERMAN), "de") for i in range(20)] + [(i + 20, " ".join(rare[k % 16] for k in range(i, i + 90)), "fi") for i in range(9)]
    rows += [(i + 40, " ".join([prose(7, 3000)] * 20), "en") for i in range(8)] + [(50, "ei se on", "xx")]
    table = frame(spark, rows, "doc_id long, text string, declared string")
    models = language.learn_languages(table)
    assert models.names == ["de", "en", "fi", "und"]  # three words are too few to learn from
    found = language.identify_languages(table.where("declared <> 'xx'"), models, "declared").collect()
    assert all(r["language"] == r["declared"] and r["accepted"] for r in found)


def test_quality_model_on_held_out_texts(spark):
    good = [(i, prose(i, 60)) for i in range(200)]
    bad = [(i + 200, " ".join(w + "$$$" for w in prose(i, 60).split())) for i in range(200)]
    docs = frame(spark, good + bad + ODD).withColumn("score", F.lit("clash"))
    labels = frame(spark, [(i, int(i < 200)) for i in range(400) if i % 4], "doc_id long, label int")
    scored = quality.score_quality(docs, quality.train_quality_model(docs, labels)).collect()
    held = [r for r in scored if r["doc_id"] is not None and r["doc_id"] % 4 == 0 and len(r["text"] or "") > 200 and r["doc_id"] != 93]
    assert all(0 <= r["score"] <= 1 for r in scored) and len(scored) == 400 + len(ODD)
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] < 200 and "$" not in r["text"]) for r in held]) > 0.97
    assert not quality.train_quality_model(docs, labels.where("false")).any()


def test_rules_count_repeated_words_like_brute_force(spark):
    twice = " ".join([prose(1, 30)] * 2)
    rows = [(1, prose(1, 40)), (2, twice), (3, "a a a a a a a a a a a a"), (4, "x\nx\n\ny $|\nx"), *ODD]
    found = rules.apply_quality_rules(frame(spark, rows).withColumn("n_words", F.lit("clash"))).collect()
    expected = []
    for doc_id, text in rows:
        w = [x for x in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if x]
        runs = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        covered = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(8)}
        expected.append((str(doc_id), len(w), sum(map(len, w)), len(covered)))
    assert sorted((str(r["doc_id"]), r["n_words"], r["word_chars"], r["n_repeat_words"]) for r in found) == sorted(expected)
    kept = {r["doc_id"]: r["kept"] for r in found}
    assert kept[1] and not kept[2] and not kept[90]
    assert next(r["n_dup_lines"] for r in found if r["doc_id"] == 4) == 2


def test_section_tokens_add_up(spark):
    rows = [(1, "One line.\n\n\nÉtude two\nlast"), (2, prose(1, 200)), (3, None), (4, "")]
    ranks = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    encoder = token_counts.SpanEncoder(ranks)
    found = token_counts.count_section_tokens(frame(spark, rows), ranks).collect()
    for doc_id, text in rows:
        own = [r for r in found if r["doc_id"] == doc_id]
        assert sum(r["n_tokens"] for r in own) == len(encoder.ends(text or ""))
        if text:
            assert "".join(text[r["start"]:r["end"]] for r in sorted(own, key=lambda r: r["section"])) == text
    assert token_counts.count_section_tokens(frame(spark, []), ranks).count() == 0
    for size in (9_999, 10_000, 300_000):  # the same tokens however long white space is split
        for text in ("a" + " " * size + "b\n" + "\n" * size + "c", "\t" * size):
            assert encoder.ends(text).tolist() == np.cumsum(encoder.sizes[encoder.encoding.encode_ordinary(text)]).tolist()
    assert encoder.ends("a" + " " * 3_000_000 + "b")[-1] == 3_000_002
    # a token over a boundary goes to the larger part, of equal parts to the first
    assert token_counts.attribute_tokens(np.array([3, 7, 9]), np.array([0, 4, 8]), np.array([4, 8, 9])).tolist() == [0, 1, 1]


def test_only_maximal_conversations_are_rendered(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yo"), (2, 0, "user", "hi"), (3, 0, "user", "hi"), (3, 1, "assistant", "yo"),
            (3, 2, "user", None), (4, 0, "user", "hi"), (4, 1, "assistant", "no"), (5, 0, "user", "hi"), (5, 1, "assistant", "no"),
            (5, 1, "assistant", "no"), (None, 0, "user", "hi"), (6, 0, None, "")]
    table = frame(spark, rows, "conv_id long, turn int, role string, text string").withColumn("length", F.lit("clash"))
    found = {r["conv_id"]: (r["n_turns"], r["copies"], r["text"]) for r in chat.format_conversations(table).collect()}
    assert found == {3: (3, 1, "<|user|>\nhi\n<|assistant|>\nyo\n<|user|>\n"), 4: (2, 2, "<|user|>\nhi\n<|assistant|>\nno"),
                     6: (1, 1, "<|unknown|>\n")}
    assert chat.format_conversations(table.where("false")).count() == 0


def test_url_rules_and_trees(spark):
    urls = ["https://A.Example.org/es/1?x=/en/", "http://example.org/en/12", "http://www.example.org/en/2", "http://b.com/de/1", "x.com/fr/",
            None, "ftp://notexample.org/es/", "http://c.com", "http://d.net?q#a/b"]
    rows = frame(spark, list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    found = {r["page_id"]: r for r in url_filter.filter_urls(rows, queries.URL_ALLOW, queries.URL_BLOCK).collect()}
    assert [found[i]["rule"] for i in range(9)] == ["example.org/es/", "example.org/en/1", "org/", "com/de/", None, None, "org/", None, None]
    assert [found[i]["host"] for i in (0, 4, 5, 8)] == ["a.example.org", "", "", "d.net"] and found[0]["path"] == "/es/1"
    assert [found[i]["verdict"] for i in range(4)] == ["block", "block", "allow", "block"]
    assert {r["verdict"] for r in found.values()} <= {"allow", "block"}
    labelled = frame(spark, [(i, f"http://site{i}.example.com/" + ("a?x=1&y=2&z=%d" % i if i % 2 else "news")) for i in range(200)], "page_id long, url string")
    parts = url_filter.url_parts(labelled).withColumn("label", (F.col("page_id") % 2).cast("int"))
    features = url_filter.lexical_features(parts, url_filter.suffix_statistics(parts))
    model = url_filter.train_url_model(features.where("page_id < 150"))
    scored = model.transform(url_filter._vectors(features.where("page_id >= 150")))
    assert scored.where("prediction <> label").count() == 0


@pytest.mark.parametrize("chunk_chars", [7, 1 << 18])
def test_archives_return_every_payload(spark, chunk_chars):
    rows = [(1, "u", "x"), (2, "u", "x"), (3, None, None), (4, "u", ""), (5, "u", "é" * 50), (6, "u", "aWARC/1.1\r\nb" * 3 + "\r\n\r\n"),
            (7, "u", "WARC/1.1"), (8, "a\r\nWARC-Type: b", "é" * 50), (9, "u", "\n\r\n\r\nWARC/1.1"), (None, "u", "z" * 20), (10, "u", "WARC/")]
    pages = frame(spark, rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    found = {r["page_id"]: r for r in warc.archive_round_trip(pages, chunk_chars=chunk_chars).collect()}
    assert len(found) == len(rows) and all(r["intact"] for r in found.values())
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert found[page_id]["payload_bytes"] == len(payload)
        assert found[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {2: 1, 4: 3, 8: 5}


def test_repeated_long_pages_keep_their_digests(spark):
    rows = [(1, "u", "abcdefghijkl")] * 3 + [(None, "u", "mnopqrstuvwxyz")] * 2
    pages = frame(spark, rows, "page_id long, url string, html string")
    found = warc.archive_round_trip(pages, chunk_chars=5).collect()
    digest = {i: base64.b32encode(hashlib.sha1(html.encode()).digest()).decode() for i, _, html in rows}
    assert sorted(str(r["page_id"]) for r in found) == ["1", "1", "1", "None", "None"]
    assert all(r["intact"] and r["payload_digest"] == digest[r["page_id"]] for r in found)


def test_piece_checksums(spark, tmp_path):
    frame(spark, [(1, "the cat"), (2, None)]).write.parquet(os.fspath(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r["ids_crc32"] for r in queries.packed_sequences(spark, os.fspath(tmp_path)).collect()}
    assert found[2] == zlib.crc32((2).to_bytes(4, "little"))


def test_near_duplicates_go_without_other_texts_of_their_id(spark):
    text, other = prose(1, 80), prose(2, 80)
    rows = [(3, text), (5, text + " end"), (5, other), (5, other), (7, other + " end"), (8, prose(3, 80)), (9, None), (None, text)]
    kept = corpus_pipeline.distinct_texts(spark, frame(spark, rows), "").collect()
    assert sorted(map(str, kept)) == sorted(map(str, frame(spark, [rows[i] for i in (0, 2, 5, 6, 7)]).collect()))
