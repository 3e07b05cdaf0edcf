"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import one_of_each_group
from stellate.llm import byte_bpe, subword_samples, syncmers
from stellate.llm.html_text import main_text
from stellate.llm.language import predicted, train
from stellate.llm.line_dedup import repeated_lines, without_lines
from stellate.llm.nearest import search
from stellate.llm.packing import pack_documents, plan_sequences
from stellate.llm.simhash import fingerprint, near_duplicate_groups, near_links
from stellate.llm.subword_samples import decoded, segmentations
from stellate.llm.token_counts import context_totals, length_histogram, totals_at
from stellate.llm.token_store import read_text, read_tokens, stored_layout, write_tokens

SCHEMA = "doc_id long, text string, lang string, size int"
WORDS = "river stone light winter garden paper window morning silver bridge forest letter market music island".split()


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with null, empty, blank, repeated, very long and odd texts."""
    texts = [None, "", "  \n ", "Of.", sentence(1, 40), sentence(1, 40), sentence(1, 40) + " end", sentence(2, 6000),
             "a   b\n \n c\x1c d é 漢字 😀 <|endoftext|> it's", sentence(3, 300) + "\n" + sentence(4, 30), "x" * 5000]
    return spark.createDataFrame([(i, t, "en", i) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.default_path()


def encoded(bpe, text):
    return Tokenizer.from_file(bpe).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_ids_are_those_of_the_tokenizer(bpe):
    """Random texts of all kinds of characters, with many borders between them."""
    letters = "ab Zé 1९ 2²½Ⅷ一ー̈'s'll_-.,\n\t\r\x1c\x1f\x85\xa0\u2003\u3000😀\x00"
    rng, tokenizer, encoder = random.Random(3), Tokenizer.from_file(bpe), byte_bpe.load(bpe)
    for length in [*range(1, 40)] * 50:
        text = "".join(rng.choices(letters, k=length))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packing_places_every_id_once(docs, bpe):
    rows = pack_documents(docs, 2048, bpe).collect()
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids, pieces = [*encoded(bpe, text), 0], sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert all(r.length == 2048 for r in pieces[1:]) and sum(r.length for r in pieces) == len(ids)
        assert all(crc(ids[r.start : r.start + r.length]) == r.ids_crc32 for r in pieces)


def test_packing_plan_fills_gaps_exactly():
    patterns = plan_sequences({7: 2, 3: 4, 5: 1, 2: 2, 1: 1}, 10)
    assert sum(p.times for p in patterns) == 4  # 36 tokens
    assert plan_sequences({}, 10) == []


def test_packing_of_no_documents(docs, bpe):
    assert pack_documents(docs.limit(0), 2048, bpe).count() == 0


def test_token_totals_match_truncated_lengths(docs, bpe):
    lengths = [len(encoded(bpe, row.text)) for row in docs.select("text").collect()]
    totals = context_totals(length_histogram(docs, bpe))
    for row in totals.collect():
        assert row.truncated_total == sum(min(n, row.length) for n in lengths)
        assert row.documents_longer == sum(n > row.length for n in lengths)
    limits = [1, 37, 10**6]
    assert {r[0]: r[1] for r in totals_at(totals, limits).collect()} == {c: sum(min(n, c) for n in lengths) for c in limits}


def test_token_files_round_trip(spark, docs, bpe, workdir):
    write_tokens(docs, f"{workdir}/ids", bpe)
    start = 0
    for row in sorted(stored_layout(spark, f"{workdir}/ids").collect()):
        ids = [*encoded(bpe, docs.where(F.col("doc_id") == row.doc_id).first().text), 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    texts = {r.doc_id: r.text for r in read_text(read_tokens(spark, f"{workdir}/ids"), bpe).collect()}
    assert texts == {r.doc_id: r.text or "" for r in docs.collect()}


def test_segmentations_are_distinct_and_decode(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = decoded(segmentations(docs, model, count=3), model).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id for r in rows} == set(texts)
    assert all(r.text == texts[r.doc_id] and r.log_inclusion <= 0 for r in rows)
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows)


def test_segmentations_of_many_texts_share_their_walks(monkeypatch):
    known = subword_samples.lattices(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 0.3)
    texts = [sentence(n, 30) for n in range(40)] + ["\U0001F9FF \u0e01", "x" * 200]  # made up for the test
    walks, walk = [], subword_samples.walk
    monkeypatch.setattr(subword_samples, "walk", lambda *given: walks.append(1) or walk(*given))

    def drawn(some, seeds):
        return [[known.piece[edge] for edge in sample.path.edges]
                for samples, _ in subword_samples.draw_all(some, seeds, 2, known) for sample in samples]

    together = drawn(texts, list(range(len(texts))))
    assert len(walks) <= 3
    assert together == [ids for seed, text in enumerate(texts) for ids in drawn([text], [seed])]


def test_simhash_groups(docs):
    rows = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert rows[0].fingerprint == "0" * 16 and rows[0].component_id == rows[1].component_id == rows[2].component_id == 0
    assert rows[5].component_id == 4 and rows[7].component_id == 7
    assert fingerprint("A b\tc") == fingerprint("a B c")


def test_near_duplicate_stage_keeps_documents_without_id(spark, docs):
    unnamed = spark.createDataFrame([(None, sentence(1, 40), "en", 0), (None, sentence(30, 40), "en", 0)], SCHEMA)
    kept = [r.doc_id for r in one_of_each_group(spark, docs.where("doc_id IN (4, 5, 7)").unionByName(unnamed), "").collect()]
    assert sorted(kept, key=str) == [4, 7, None, None]


def test_links_connect_all_prints_within_three_bits(spark):
    pick = random.Random(1)
    prints = {pick.getrandbits(64) for _ in range(40)}
    prints |= {p ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5))) for p in list(prints) for _ in range(20)}
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    links = [(signed[a], signed[b]) for a, b in near_links(spark.createDataFrame([(s,) for s in signed], "simhash long")).collect()]

    def groups(pairs):
        parent = {p: p for p in prints}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in pairs:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        return {p: root(p) for p in prints}

    assert groups(links) == groups((a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3)


def test_search_equals_brute_force(spark):
    random_rows = np.random.default_rng(2).integers(-20, 20, (300, 8))
    random_rows[100:160] = random_rows[0]  # many copies
    rows = [(i, x.tolist()) for i, x in enumerate(random_rows)]
    vectors = spark.createDataFrame([*rows, (900, None), (901, [1] * 7 + [None])], "vec_id long, vector array<long>")
    queries = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    expected = set()
    for i in range(0, 300, 20):
        best = sorted((-int(random_rows[i] @ x), j) for j, x in enumerate(random_rows) if j != i)[:5]
        expected |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    assert {tuple(r) for r in search(queries, vectors, 5).collect()} == expected
    assert search(queries.limit(0), vectors.limit(0), 5).count() == 0


def test_repeated_lines_equal_brute_force(spark):
    """Lines with small edits; documents are not in the order of their ids."""
    pick, rows, sets, expected = random.Random(3), [], [], set()
    for doc_id in range(60):
        lines = []
        for _ in range(pick.randint(0, 5)):
            words = sentence(pick.randrange(12), pick.choice([3, 30, 90])).split()
            if pick.random() < 0.5:
                words[pick.randrange(len(words))] = f"new{doc_id}"
            lines.append(" ".join(words))
        rows.append((doc_id, "\n".join(lines), "en", 0))
        for number, line in enumerate("\n".join(lines).split("\n")):
            words = line.split()
            own = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
            if own and any(len(own & other) >= 0.8 * len(own | other) for other in sets):
                expected.add((doc_id, number))
            if own:
                sets.append(own)
    pick.shuffle(rows)
    docs = spark.createDataFrame([*rows, (99, None, None, 0)], SCHEMA)
    found = repeated_lines(docs)
    assert {(r.doc_id, r.line) for r in found.collect()} == expected
    kept = {r.doc_id: r.text for r in without_lines(docs, found).collect()}
    assert 99 in kept and all(not any((d, n) in expected for n in range(9)) or kept.get(d) != t for d, t, _, _ in rows)


def test_short_lines_repeat_and_blank_rests_go(spark):
    texts = ["Of the.\n\n漢字仮名交じり文", "Of  the.\nnew", "漢字仮名交じり文\n \nOf the.\n", " \n", "Of them."]
    docs = spark.createDataFrame([(i, t, "en", i) for i, t in enumerate(texts)], SCHEMA)
    found = repeated_lines(docs)
    assert {(r.doc_id, r.line, r.match_key, r.match_line) for r in found.collect()} == {(1, 0, 0, 0), (2, 0, 0, 2), (2, 2, 0, 0)}
    assert {r.doc_id: r.text for r in without_lines(docs, found).collect()} == {0: texts[0], 1: "new", 3: " \n", 4: "Of them."}


def test_fingerprints(docs):
    pairs = syncmers.with_follower(docs.select("doc_id", "text"), "doc_id", {"sketch": syncmers.sketch(F.col("text"))}, {"doc_id": "next"})
    rows = {r.doc_id: r for r in pairs.withColumn("alike", syncmers.likeness(F.col("sketch"), F.col("sketch"))).collect()}
    assert {k: r.next for k, r in rows.items()} == {k: (k - 1) % 11 for k in range(11)}
    assert rows[4].sketch == rows[5].sketch and all(r.alike == 1 for r in rows.values())


def test_likeness_sees_passages_and_short_edits(spark):
    """Made-up texts: a shared passage at another place, one changed passage, and half-changed short or unspaced texts."""
    passage, unspaced = sentence(20, 1000), "".join(chr(0x4E00 + random.Random(9).randrange(5000) + n) for n in range(3000))
    cases = [
        (sentence(21, 9000) + " " + passage, passage + " " + sentence(22, 9000), 0.05, 0.2),
        (sentence(21, 9000) + " " + passage, sentence(21, 9000) + " " + sentence(23, 1000), 0.8, 0.95),
        ("silver garden by the river", "silver garden on my island", 0.3, 0.8),
        (unspaced, unspaced[:1500] + sentence(24, 200), 0.5, 1 - 1e-9),
        (sentence(21, 40), sentence(21, 40), 1, 1),
    ]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b, _, _) in enumerate(cases)], "id int, a string, b string")
    one, other = (syncmers.sketch(F.col(c)).alias(c) for c in "ab")
    found = rows.select("id", one, other).select(
        "id", syncmers.likeness(F.col("a"), F.col("b")).alias("alike"),
        (syncmers.fingerprint(F.col("a")) == syncmers.fingerprint(F.col("b"))).alias("same"),
    )
    for row in found.collect():
        low, high = cases[row.id][2:]
        assert low <= row.alike <= high and row.same == (low == 1), row


def test_likeness_can_be_read_from_fingerprints(docs):
    def neighbours(printed: str) -> set:
        found = [printed[at:at + 9] for at in range(0, len(printed), 9)]
        return {(one[1:], other) for one, other in zip(found, found[1:])} if len(found) > 1 else set(found)

    sketched = docs.select("doc_id", syncmers.sketch(F.col("text")).alias("sketch"))
    other = sketched.select(F.col("doc_id").alias("other"), F.col("sketch").alias("other_sketch"))
    rows = sketched.join(other, F.col("doc_id") <= F.col("other")).select(
        syncmers.fingerprint(F.col("sketch")).alias("a"), syncmers.fingerprint(F.col("other_sketch")).alias("b"),
        syncmers.likeness(F.col("sketch"), F.col("other_sketch")).alias("alike"),
    ).collect()
    for row in rows:
        kinds = [row.a.split("."), row.b.split(".")]
        one, two = (neighbours(kind[min(map(len, kinds)) - 1]) for kind in kinds)
        expected = 2 * len(one & two) / (len(one) + len(two)) if one or two else 1.0
        assert abs(row.alike - expected) < 1e-12


def test_main_text():
    page = ("<title>t</title><nav><a href=/>Home</a></nav><div class=ad>Buy this now, it is a good thing to have</div><article><h1>Head</h1>"
            "<p>A long enough &amp; plain\n paragraph of the article.<p>Short.</article><div id=comments>I liked this article a lot</div><footer>f</footer>")
    assert main_text(page) == "Head\n\nA long enough & plain paragraph of the article.\n\nShort."
    assert [main_text(x) for x in (None, "", "<p></p>", "plain")] == ["", "", "", "plain"]


def test_main_text_keeps_all_parts_of_an_article():
    """Made-up pages whose article has one long part and shorter ones beside it."""
    long = [f"Paragraph {n} of the long part, with a good many plain words in it to read." for n in range(12)]
    inner = "".join(f"<p>{text}</p>" for text in long)
    for outer in ("article", "main", "div"):
        page = f"<body><nav>Home</nav><{outer}><h1>Head</h1><div>{inner}</div><div><p>The last paragraph, which stands on its own.</p></div></{outer}></body>"
        assert main_text(page).split("\n\n") == ["Head", *long, "The last paragraph, which stands on its own."]


def test_language_of_held_out_documents(spark):
    """Two made-up languages with letters of their own habits."""
    pick = random.Random(5)
    syllables = {"aa": ["ko", "mi", "ra", "tu"], "bb": ["sch", "ent", "urg", "pfl"]}
    rows = [(i, " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(30)), lang, 0)
            for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, "aa", 0), (901, "12 34", None, 0)], SCHEMA)
    model = train(docs.where("doc_id % 4 != 2"))
    found = docs.withColumn("found", predicted(model, F.col("text"))).select("doc_id", "lang", "found.*").collect()
    assert all(r.language == (r.lang if r.doc_id < 900 else "und") for r in found)
    assert train(docs.limit(0)).languages == []


def test_unknown_languages_are_rejected(spark):
    """Made-up languages, of which one or two are learned, from few or many texts."""
    pick = random.Random(6)
    syllables = {"aa": ["ko", "mi", "ra", "tu"], "bb": ["sch", "ent", "urg", "pfl"], "cc": ["vez", "joq", "wyx", "hab"]}
    rows = [(i, " ".join("".join(pick.choices(parts, k=3)) for _ in range(30)), lang, 0)
            for i, (lang, parts) in enumerate([*syllables.items()] * 60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for known, texts in ((["aa", "bb"], 150), (["aa"], 150), (["aa", "bb"], 30)):
        model = train(docs.where(F.col("lang").isin(known) & (F.col("doc_id") < texts)))
        found = docs.where("doc_id >= 150").select("lang", predicted(model, F.col("text")).alias("found")).collect()
        assert all(r.found.rejected == (r.lang not in known) for r in found)


@pytest.mark.parametrize("odd", ["<![bogus[ x ]]>", "<![ [", "<![if x]>", "<![CDATA[ x ]]>", "<!", "<?", "<![bogus"])
def test_odd_declarations_do_not_stop_a_page(odd):
    text = sentence(6, 60)
    assert text in main_text(f"<body><article><p>{text}</p></article>{odd}</body>")
    assert isinstance(main_text(odd), str)


def test_ids_made_of_heading_text_do_not_hide_parts_of_an_article():
    one, two, three = sentence(7, 60), sentence(8, 60), sentence(9, 60)
    page = (f'<article><p>{one}</p><h2 id="related-work">Related work</h2><p>{two}</p>'
            f'<section id="privacy"><h2>Privacy</h2><p>{three}</p></section></article>')
    assert main_text(page).split("\n\n") == [one, "Related work", two, "Privacy", three]


def test_link_items_of_an_article_stay():
    """Made-up article that ends with a list of sources, some of them all link."""
    one, two = sentence(10, 60), sentence(11, 60)
    sources = ["A book of rivers, third edition, with maps", *(f"Source number {n}" for n in range(6))]
    items = f"<li>{sources[0]}</li>" + "".join(f"<li><a href=/s>{source}</a></li>" for source in sources[1:])
    page = f"<body><ul><li><a href=/>Home</a></li></ul><article><p>{one}</p><p>{two}</p><ul>{items}</ul></article></body>"
    assert main_text(page).split("\n\n") == [one, two, *sources]


def test_deeply_nested_pages_take_time_in_proportion():
    started = time.monotonic()
    assert main_text("<div>" * 100_000 + "text") == "text"
    assert main_text("<a><div>" + "<ul>" * 50_000 + "text" + "</a>" * 50_000) == "text"
    assert time.monotonic() - started < 60
