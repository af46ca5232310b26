"""The corpus operators against plain versions of their rules, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from reelsense.llm import (
    decontamination,
    id_coder,
    importance,
    language_id,
    mixing,
    ngram_join,
    quality_rules,
    text_encoder,
    token_files,
    warc,
    wrappers,
)
from reelsense.llm.components import connected_components
from reelsense.llm.wordscan import order_within

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, key_a string, size string, lines string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def corpus() -> list[tuple]:
    """Invented texts: exact and near copies, shared passages, repeated rows, nulls, blanks and a very long text."""
    rng = random.Random(4)
    words = ["Ober", "mira", "tolu", "véra", "sonk", "delta", "ipso", "ÉTA", "quill", "noor", "x#y", "zest", "42", "brim"]
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "a b c", "!!! ???", "mira\n\nmira"]
    for _ in range(12):
        base = [rng.choice(words) + str(rng.randrange(60)) for _ in range(rng.choice([30, 80, 200]))]
        texts.append(" ".join(base))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(99))
            texts.append(" ".join(copy[:15]) + "\n" + " ".join(copy[15:]))
    texts.append(" ".join(rng.choice(words) + str(rng.randrange(9999)) for _ in range(60_000)))
    rows = [(i * 3, t, "en" if i % 2 else None, f"s{i % 4}" if i % 5 else None, i, "k", "s", "l") for i, t in enumerate(texts)]
    return [*rows, rows[9], rows[9], (None, texts[10], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCUMENT).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def shingles(text: str | None, n: int) -> frozenset:
    words = WORD.findall(fold(text))
    return frozenset(tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()


def groups_by_pairs(rows: list[tuple], least_pct: int, n: int) -> list[tuple]:
    sets = [shingles(r[1], n) for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= least_pct * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    return [(r[0], len(s), least[root[i]]) for i, (r, s) in enumerate(zip(rows, sets, strict=True))]


@pytest.mark.parametrize(("least_pct", "ngram"), [(85, 4), (80, 5), (60, 2)])
def test_near_duplicate_groups_equal_all_pairs(docs, least_pct, ngram):
    probe = max(30, 100 - least_pct + 15)
    old, ngram_join.PROBE_PCT = ngram_join.PROBE_PCT, probe
    try:
        found = ngram_join.near_duplicate_groups(docs, least_pct, ngram).select("doc_id", "n_shingles", "component_id").collect()
    finally:
        ngram_join.PROBE_PCT = old
    assert sorted(map(tuple, found), key=str) == sorted(groups_by_pairs(corpus(), least_pct, ngram), key=str)


def test_one_document_of_each_group_stays(docs, nothing):
    kept = ngram_join.keep_one_per_group(docs, 85, 4)
    assert kept.columns == docs.columns
    expected = {(r[0], r[1]) for r, g in zip(corpus(), groups_by_pairs(corpus(), 85, 4), strict=True) if not g[1] or r[0] == g[2]}
    assert {(r.doc_id, r.text) for r in kept.collect()} == expected
    assert kept.where("text RLIKE '[a-z]'").groupBy("text").count().where("count > 1").count() == 0
    assert ngram_join.keep_one_per_group(nothing).count() == 0


def test_one_of_near_copies_without_ids_stays(spark):
    words = [f"w{i}" for i in range(200)]
    copies = [" ".join([*words, f"end{i}"]) for i in range(3)]
    others = [" ".join(reversed(words)), "short text"]
    docs = spark.createDataFrame([(None, t) for t in [*copies, *others]], "doc_id long, text string")
    kept = [r.text for r in ngram_join.keep_one_per_group(docs).collect()]
    assert len(kept) == 3 and set(others) < set(kept)


def test_large_families_are_compared_in_blocks(docs, monkeypatch):
    monkeypatch.setattr(ngram_join.set_join, "BLOCK_TOKENS", 150)
    found = ngram_join.near_duplicate_groups(docs, 85, 4).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == sorted(groups_by_pairs(corpus(), 85, 4), key=str)


def test_connected_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionByName(
        spark.createDataFrame([(101, 100), (7, 7)], "a long, b long")
    )
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {*((i, 0) for i in range(61)), (100, 100), (101, 100)}


def test_contamination_equals_a_scan(spark, docs, nothing):
    texts = [r[1] for r in corpus() if r[1]]
    items = [(1, " ".join(texts[9].split()[3:40])), (12, texts[9].upper()), (2, "a, B c"), (3, None), (4, "..."), (2, "a b c"), (None, "42 x")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = word.findall(fold(text))
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add("" if item is None else str(item))
    expected = set()
    for r in corpus():
        w, hit, ids = word.findall(fold(r[1])), set(), set()
        for k in range(len(w)):
            for n in {len(x) for x in windows}:
                if k + n <= len(w) and tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    ids |= windows[tuple(w[k : k + n])]
        expected.add((r[0], len(w), len(hit), tuple(sorted(ids))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contamination(docs, benchmark)
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found.collect()} == expected
    assert found.agg(F.sum("copies")).first()[0] == len(corpus())
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    bad = {i for i, n, hit, _ in expected if hit and 20 * hit >= n}
    assert clean.where(F.col("doc_id").isin(bad)).count() == 0 < len(bad)
    cut = decontamination.cut_benchmark_passages(docs, benchmark)
    assert cut.count() == len(corpus())
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(corpus())
    assert decontamination.find_contamination(nothing, benchmark).count() == 0


def test_mix_reaches_its_targets(docs, nothing):
    rows = mixing.source_mix_report(docs).collect()
    assert rows and sorted(rows, key=str) == sorted(mixing.source_mix_report(docs.repartition(5)).collect(), key=str)
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    assert Counter(r["size"] for r in rows) == Counter(len(WORD.findall(x[1] or "")) for x in corpus())
    for target in {r.target for r in rows}:
        source = [r for r in rows if r.target == target]
        assert target <= 2 * source[0].source_size
        assert abs(sum(r.taken for r in source) - target) <= max(r["size"] for r in source)
    assert mixing.mix_sources(docs).columns == docs.columns
    words = mixing.mix_sources(docs).agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == sum(r.taken for r in rows)
    assert mixing.mix_sources(nothing).count() == 0


def test_targets_stop_at_the_cap_and_reshare(spark):
    totals = spark.createDataFrame([("a", 10, 1), ("b", 100, 2), ("c", 90, 2), (None, 0, 1)], "source string, source_size long, documents long")
    found = {r.source: round(r.target, 6) for r in mixing.source_targets(totals, (5, 2, 1), 150, 2).collect()}
    assert found == {"a": 20.0, "b": 186.666667, "c": 93.333333, None: 0.0}


def test_language_network_learns_and_covers_whole_texts(spark, nothing):
    rng = random.Random(2)
    kinds = {"aa": "katoru minase ", "bb": "zwölf grünße ", "cc": "'ohe l'eau qui "}
    rows = [(i, "".join(rng.choice(kinds[k].split()) + " " for _ in range(rng.choice([8, 90]))), k, "s") for i, k in enumerate([*kinds] * 60)]
    rows += [(1000, None, None, None), (1001, "123 ...", "aa", None), (None, "katoru minase", None, None), (1002, "zwölf grünße " * 20_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = language_id.identify_languages(docs, language_id.fit_language_model(docs)).select("doc.*", "lang_pred", "score").collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if r.lang and r.doc_id < 1000 and zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.95 * len(held_out) > 0
    others = {r.doc_id: r.lang_pred for r in found if r.doc_id is None or r.doc_id >= 1000}
    assert others == {1000: "und", 1001: "und", None: "aa", 1002: "bb"}
    assert language_id.keep_identified(nothing).count() == 0


@pytest.mark.parametrize("ids", [[], [5], [1, 2, 3] * 70, [70_000, 3] * 200, list(range(5000))])
def test_blocks_of_ids_round_trip(ids):
    block = id_coder.encode_block(np.array(ids, dtype=np.uint32))
    assert id_coder.decode_block(io.BytesIO(block).read).tolist() == ids
    if len(ids) > 1:
        damaged = bytearray(block)
        damaged[16] ^= 1
        with pytest.raises(ValueError):
            id_coder.decode_block(io.BytesIO(bytes(damaged)).read)


def test_a_block_keeps_its_format_and_values_can_be_coded_together():
    ids = (np.arange(20_000) ** 2 % 7_001 % 900).astype(np.uint32)
    assert zlib.crc32(id_coder.encode_block(ids)) == 1268945539
    shares = id_coder._Frequencies(np.array([[1.0, 2.0, 3.0]]))
    first, second, lanes = np.array([0, 2]), np.array([1, 1]), np.array([3, 1])
    together, apart = id_coder._Encoder(4), id_coder._Encoder(4)
    together.put(lanes, (shares, first), (shares, second))
    apart.put(lanes, (shares, first))
    apart.put(lanes, (shares, second))
    assert [x.tolist() for x in together.finish()] == [x.tolist() for x in apart.finish()]


def test_small_families_are_compared_in_one_call(spark):
    """A call of its own for each of 20 families would give 20 rows."""
    sets = [(i, np.arange(i // 2 * 10, i // 2 * 10 + 5, dtype=np.uint64).tobytes()) for i in range(40)]
    sets = spark.createDataFrame([(i, 5, bytearray(x)) for i, x in sets], ngram_join.set_join.SET_SCHEMA)
    members = spark.range(40).selectExpr("id AS set_id", "5 AS size", "id div 2 * 2 AS family")

    def ends(tokens, block, place, least_pct):
        return np.array([[0, len(tokens) - 1]])

    assert [tuple(r) for r in ngram_join.set_join.compare_families(sets, members, 80, ends).collect()] == [(0, 39)]
    links = ngram_join.set_join.compare_families(sets, members, 80, ngram_join.set_join.spanning_links).collect()
    assert sorted(tuple(sorted(r)) for r in links) == [(i, i + 1) for i in range(0, 40, 2)]


@pytest.mark.parametrize("hashes", [[9 << 59, 1, 5 << 59, 1, 7], [3, 2, 1, 2, 1]])
def test_hashes_are_ordered_to_their_last_bit(hashes):
    owner, hashes = np.array([0, 0, 0, 3, 3]), np.array(hashes, dtype=np.uint64)
    order = order_within(owner, hashes)
    assert list(zip(owner[order], hashes[order], strict=True)) == sorted(zip(owner, hashes, strict=True))


def test_token_files_equal_the_tokenizer(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted((r[:2] for r in corpus()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = token_files.tokenize_corpus(docs, path).drop("file").orderBy("start").collect()
    assert [tuple(r) for r in found] == expected
    assert token_files.tokenize_corpus(nothing, path).count() == 0


def test_words_of_plain_texts_get_the_ids_of_the_tokenizer():
    """Plain texts, also of accented and Cyrillic letters, don't go through the library's own slow search for words."""
    from tokenizers import Tokenizer

    path, rng = token_files.default_tokenizer(), random.Random(8)
    tokenizer, encoder = Tokenizer.from_file(path), text_encoder.word_encoder(path)
    letters = [chr(i) for i in [*range(0xC0, 0x180), *range(0x400, 0x460)]]
    texts = [f"{a}{b}{a.lower()} x{a}'s{b}" for a in letters for b in ("", "7", "!?", "\u0301")]
    some = [*"aeinst AEINST  \n\t.,'$#(&<|>-_08", *letters[::9], "'s", "'ll", "\u0301", "\u0338", "\u00a0", "“", "²", "Σ", "\x1e", "你"]
    texts += ["".join(rng.choices(some, k=rng.randrange(60))) for _ in range(4000)]
    raw = [x.encode() for x in texts]
    ids, counts, _ = encoder.encode(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    found = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]
    assert text_encoder._PLAIN.fullmatch("Überall été, Łódź и Ёлка")


def test_archives_round_trip(spark, scratch):
    rows = [(i, f"http://h/{i}", f"<p>page {i % 40}</p>" * 20) for i in range(80)] + [(90, None, None), (91, "u v", ""), (None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, f"{scratch}/a")).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        record, payload = found[page_id], (html or "").encode()
        owner = max((r[0] for r in rows if (r[2] or "") == (html or "") and r[0] is not None), default=None)
        assert (record.payload_bytes, record.record_type) == (len(payload), "response" if owner == page_id else "revisit")
        assert record.refers_to == (None if owner == page_id else owner)
        assert record.payload == (payload if owner == page_id else None)
        assert record.payload_digest == warc.payload_digest(payload)
    large = warc.write_archives(pages, f"{scratch}/b", least_revisit_bytes=10**6)
    assert warc.read_archives(large).where("record_type = 'revisit'").count() == 0
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"{scratch}/c")).count() == 0


def test_damaged_records_are_errors():
    record = warc.format_record(1, "http://h", "<p>text</p>", None, False)
    assert warc.parse_record(record)[0] == 1
    for damaged in (record[:-1], record + b"x", record.replace(b"<p>", b"<q>"), record.replace(b"WARC-Date", b"Date"), b"none"):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(zstandard.compress(record)).read))


def test_text_counts_equal_plain_ones(docs):
    def plain(text: str) -> tuple:
        words = WORD.findall(text)
        uses = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        inside = {k + i for k in range(len(words) - 2) if uses[tuple(words[k : k + 3])] > 1 for i in range(3)}
        lines = text.split("\n")
        repeated = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)

    found = quality_rules.text_statistics(docs).select("doc_id", *quality_rules.COUNTS[:5]).collect()
    assert Counter(map(tuple, found)) == Counter((r[0], *plain(r[1] or "")) for r in corpus())


def test_learned_rules_find_the_planted_condition(spark):
    rng = np.random.default_rng(3)
    rows = rng.random((3000, len(quality_rules.MEASURES)))
    poor = (rows[:, 0] > 0.7) & (rows[:, 3] <= 0.5) | (rows[:, 5] > 0.9)
    rules = quality_rules.learn_rules(rows, poor)
    found = np.logical_or.reduce([quality_rules.covers(rule, rows) for rule in rules])
    assert (found == poor).mean() > 0.97
    assert quality_rules.learn_rules(rows, np.zeros(len(rows), bool)) == []
    counts = {c: 1 for c in quality_rules.COUNTS}
    row = spark.createDataFrame([counts])
    always = [[quality_rules.Condition("words", True, 0.5)]]
    assert row.select(quality_rules.verdict(always), quality_rules.verdict([])).first()[:] == (False, True)


def test_importance_prefers_texts_like_the_target(spark, docs, nothing):
    rows = [(i, " ".join(random.Random(i).choices(["mira", "tolu", "sonk"] if i % 2 else ["junk", "spam", "trash"], k=40))) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    weights = importance.importance_weights(table, table.where("doc_id < 100 AND doc_id % 2 = 1"))
    chosen = importance.sample_by_importance(weights, 80).where("selected").collect()
    assert len(chosen) == 80 and all(r.doc_id % 2 for r in chosen)
    everyone = importance.importance_weights(docs, docs.where("false"))
    assert {r.log_weight for r in everyone.collect()} == {0.0}
    assert importance.sample_by_importance(everyone, 10**6).where("selected").count() == len(corpus())
    assert importance.sample_by_importance(importance.importance_weights(nothing, nothing), 5).count() == 0


def test_wrappers_find_the_article(spark):
    def page(body: str) -> str:
        return (
            "<html><head><title>T</title><script>if (a < b) '</p>'</script></head><body><header>Site</header><nav><a href='/'>Home</a></nav>"
            f"<div class='post'><h1>Head</h1>{body}<form>Name</form></div><div id='comments'><p>First!</p></div><aside>Side</aside><footer>End</footer>"
        )

    rows = [(i, f"http://h.example/{i}", page(f"<p>Body&nbsp;{i} &amp;\n more <b>bold</b> text" + "<p>again" * i)) for i in range(6)]
    rows += [(10, None, None), (11, "none", ""), (12, "http://h.example/x", "<article>Other <p>shape</article><p>out"), (None, None, "plain")]
    found = {r.page_id: r for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(6):
        assert found[i].text == "\n".join(["Head", f"Body {i} & more bold text", *["again"] * i])
    assert [found[i].text for i in (10, 11, 12, None)] == ["", "", "Other\nshape", "plain"]
    assert all(r.n_chars == len(r.text) for r in found.values())


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div class=post><h1>Title</h1><p>Lead</p><div class=body>{long}</div></div>", "Title\nLead\n{long}"),
        ("<main><h1>Title</h1><article>{long}</article></main><p>Out", "Title\n{long}"),
        ("<article class=a>{long}</article><article class=b>Second</article>", "{long}\nSecond"),
        ("<nav>Menu</nav><div><p>Short</p></div><div>{long}</div><footer>End</footer>", "Short\n{long}"),
    ],
)
def test_no_text_beside_the_longest_block_is_lost(page, text):
    long = " ".join(["word"] * 200)
    page, text = page.format(long=long), text.format(long=long)
    pattern = wrappers.infer_pattern(page)
    assert wrappers.read_page(page, wrappers.article_path(pattern)) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div class='site has-sidebar'><p>{long}</div>", "{long}"),
        ("<article class='post comments-open'>{long}</article>", "{long}"),
        ("<div class='site sidebar'><article class=comments>{long}<p class=share>Share</article></div>", "{long}"),
        ("<main><p>Intro</p><div class=widget><article>{long}</article></div></main>", "Intro\n{long}"),
        ("<h1>Title</h1><div class=widget>{long}</div><div class=widget>{long}</div><div class='ad'>Buy</div>", "Title\n{long}\n{long}"),
        ("<article>{long}</article><div id=comments><article>First!</article></div>", "{long}"),
    ],
)
def test_a_name_does_not_hide_the_article(page, text):
    long = " ".join(["word"] * 200)
    page, text = page.format(long=long), text.format(long=long)
    assert wrappers.read_page(page, wrappers.article_path(wrappers.infer_pattern(page))) == text


def test_language_stage_keeps_columns_of_any_name(spark):
    rows = [(i, "Der Hund und die Katze " * 9 if i % 2 else "the dog and the cat " * 9, "de" if i % 2 else "en", 1) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, `my col` int")
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns
    assert kept.count() > 60


def page_texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_text_on_every_page_of_a_host_is_template(spark):
    """Made-up pages without an article element; two of them are copies."""
    bodies = [" ".join(f"word{i * j}" for j in range(1, 30)) for i in range(20)]
    bodies[7] = bodies[6]
    page = "<div><h2>My site</h2><p>Subscribe to our letter today</p><p>{}</p><p>Second {}</p></div><div>All rights reserved</div>"
    assert page_texts(spark, [page.format(b, i) for i, b in enumerate(bodies)]) == [f"{b}\nSecond {i}" for i, b in enumerate(bodies)]


def test_a_host_of_copies_keeps_its_text(spark):
    assert page_texts(spark, ["<p>One text</p><p>for all</p>"] * 9) == ["One text\nfor all"] * 9


def test_elements_within_a_line_are_never_furniture(spark):
    page = "<article><p>Text on <span class='search'>search</span> engines</p></article>"
    assert page_texts(spark, [page]) == ["Text on search engines"]


def test_pages_may_nest_without_end(spark):
    """Thousands of made-up unclosed elements around an article, and inside one."""
    pages = ["<div>" * 3000 + "<nav>Menu</nav><article><h1>Deep</h1><div>inner</div><p>text</p></article></div>out", "<article>" + "<div>a" * 3000]
    found = page_texts(spark, [*pages, "<nav>" * 3000 + "x"])
    assert found == ["Deep\ninner\ntext", "\n".join("a" * 3000), ""]


def test_no_pages(spark):
    assert page_texts(spark, []) == []
