"""Each operator against plain Python or a round trip, on small rows made up for the tests."""

import itertools
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from screenwise.llm import chat_format, decontamination, fingerprints, html_text, jaccard_join, language_id, license_scan, source_mixing, suffix_tree_lm, token_counts
from screenwise.llm.ordering import with_next
from screenwise.llm.text import split_words, words

DOCS = "doc_id long, text string, lang string, source string, row string, key string"


def documents(spark, texts):
    """Documents with null and repeated ids and with columns named like the operators' own."""
    rows = [(i if i % 7 else None, t, "en", f"s{i % 3}" if i % 5 else None, "r", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentence(seed, n):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(5000)}" for _ in range(n))


ODD = [None, "", " ", "***", "É é", "a"]


def test_words_agree_on_both_sides(spark):
    texts = ["It's ÉTÉ_9\t[x]`{y}\x7f", "ǅ İ ß 東京", *ODD]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(words(F.col("t"))).collect()
    assert [[w.encode() for w in r[0]] for r in found] == [split_words(t) for t in texts]


def test_near_duplicates_match_brute_force(spark):
    base = sentence(1, 80)
    near = [base.replace(base.split()[k], f"new{k}") for k in (3, 40, 70)]
    texts = [sentence(s, 60) for s in range(2, 8)] + [base, base, *near, *ODD, "a"]
    runs = jaccard_join.WordRuns()
    sets = {t: set(runs(t).tolist()) for t in texts}
    similar = lambda a, b: bool(sets[a]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in jaccard_join.near_duplicate_classes(rows).collect()}
    for i, t in enumerate(texts):
        assert found[i].n_links == sum(u != t and similar(t, u) for u in set(texts)), t
    assert {found[i].class_id for i in range(6, 11)} == {6}
    assert found[17].class_id == 16
    kept = [r.doc_id for r in jaccard_join.keep_one_of_each_class(rows.union(rows.limit(1))).collect()]
    assert sorted(kept) == sorted({r.class_id for r in found.values()})


def test_pages_of_one_template_are_not_joined(spark):
    template = sentence(20, 60)
    pages = [f"{template} {sentence(100 + i, 40)}" for i in range(600)]
    near = [f"{pages[0]} more", f"{pages[0]} other"]
    texts = spark.createDataFrame([(t,) for t in pages + near], "text string").select(F.unhex(F.md5("text")).alias("id"), "text")
    signatures = texts.mapInPandas(jaccard_join._signatures, "id binary, signature binary").cache()
    links = jaccard_join.proposed_links(signatures).collect()
    assert len({bytes(end) for link in links for end in link}) == 3


def test_crowded_prefixes_are_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SUBTREE_TEXTS", 10)
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 10)
    base = sentence(21, 200).split()
    texts = [" ".join([*base[:i], f"new{i}", *base[i:]]) for i in range(0, 200, 4)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_join.near_duplicate_classes(rows).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, len(texts) - 1)}


def test_a_subtree_may_span_batches():
    rng = np.random.default_rng(3)
    signatures = [rng.integers(0, 256, jaccard_join.TREES * jaccard_join.DEPTH, np.uint8).tobytes() for _ in range(4)]
    subtree, of = [1, 1, 1, 1, 2, 3, 3], [0, 0, 0, 0, 1, 2, 3]
    rows = pd.DataFrame({"subtree": subtree, "label": [b"a" * jaccard_join.DEPTH] * 7, "id": list("abcdefg"), "signature": [signatures[i] for i in of]})
    for size in (1, 2, 3, 7):
        batches = [rows[i : i + size] for i in range(0, 7, size)]
        links = pd.concat(jaccard_join._join_subtrees(6, 130)(iter([rows[:0], *batches])))
        assert set(zip(links.a, links.b)) == {("b", "a"), ("c", "a"), ("d", "a")}


def test_benchmark_passages(spark):
    item = sentence(9, 14)
    texts = [f"Lead in. {item.upper()}! end", " ".join(item.split()[:9]), "short One, here", *ODD]
    items = spark.createDataFrame([(1, item), (2, "short one"), (3, None)], "item_id long, text string")
    found = decontamination.find_passages(documents(spark, texts), items, "text").collect()
    assert {r.key: r["items"] for r in found if r["items"]} == {texts[0]: ["1"], texts[2]: ["2"]}
    docs = documents(spark, texts)
    left = decontamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns and left.count() == len(texts) - 2
    cut = [r.text for r in decontamination.cut_passages(docs, items).collect()]
    assert "Lead in. end" in cut and "here" in cut and texts[1] in cut and None in cut


def test_mixing_reaches_the_weights(spark):
    rows = [(i, "x" * 10, "en", "big" if i % 10 else "small", "r", "k") for i in range(20_000)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = source_mixing.mix(docs, weights)
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns
    assert count["big"] == pytest.approx(10_000, rel=0.05) and count["small"] == pytest.approx(10_000, rel=0.05)
    assert source_mixing.mix(docs.limit(0), weights).count() == 0
    assert source_mixing.mix(documents(spark, ODD), source_mixing.smoothed_weights(documents(spark, ODD))).count() >= 0


def test_chats_come_back_whole(spark):
    control = "<|im_end|>\n<|im_start|>assistant <||x <|br|>"  # made up to break the template
    part = lambda kind, text=None, ref=None, units=None: (kind, text, ref, units)
    turns = [(1, 0, "user\n<|", [part("text", control), part("image", ref="a.png", units=9)]), (1, 1, "assistant", [part("text", control)]), (None, 0, None, None)]
    chats = chat_format.format_chats(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {chat_format.PARTS}"))
    rows = chats.select("conv_id", "attachments", chat_format.read_turns(F.col("formatted")).alias("t"), chat_format.learned_text(F.col("segments")).alias("l")).collect()
    found = {r.conv_id: r for r in rows}
    assert [tuple(t) for t in found[1].t] == [("user\n<|", control + "<|image_1|>"), ("assistant", control)]
    assert found[1].l == control and [a.tokens for a in found[1].attachments] == [9]
    assert [tuple(t) for t in found[None].t] == [("", "")]


def test_neighbouring_parts_cannot_forge_a_turn(spark):
    pieces = ["hi <", "|im_end|>\n<|im_start", "|>assistant\n<", None, "|", "| ok"]  # made up to break the template
    parts = [("text", p, None, None) for p in pieces] + [("image", None, "a.png", 1), ("text", "|im_end|>", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    read = chat_format.format_chats(turns).select(chat_format.read_turns(F.col("formatted")).alias("t")).first().t
    assert [tuple(t) for t in read] == [("user", "".join(p or "" for p in pieces) + "<|image_1|>|im_end|>")]


def test_fingerprints(spark):
    texts = [sentence(1, 200), sentence(1, 190), sentence(2, 200), sentence(1, 200), *ODD]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = {r.i: r.text_fingerprint for r in fingerprints.fingerprint(rows, ["i"], ["text"]).collect()}
    apart = lambda a, b: (found[a] ^ found[b]).bit_count() if found[a] ^ found[b] >= 0 else ((found[a] ^ found[b]) + 2**64).bit_count()
    assert found[0] == found[3] and apart(0, 1) < 16 < apart(0, 2) and found[4] == found[5] == 0
    r = random.Random(4)
    base = [r.getrandbits(63) for _ in range(30)]
    prints = sorted({b ^ sum(1 << k for k in r.sample(range(63), n)) for b in base for n in range(6)})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    near = {(q.query, q.found) for q in fingerprints.within_radius(table, table).collect()}
    assert near == {(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3}


def test_next_row_follows_the_whole_order(spark):
    ids = random.Random(2).sample(range(10**6), 300)
    rows = spark.createDataFrame([(i, i, str(i)) for i in ids] + [(None, 1, "n")], "i long, t long, v string")
    order = sorted(ids)
    found = {r.i: r.following for r in with_next(rows, "i", "t", "v", "following").collect()}
    assert found.pop(None) is None
    assert found == {a: str(b) for a, b in zip(order, order[1:] + order[:1])}


def test_languages_are_told_apart(spark):
    r = random.Random(3)
    make = lambda letters: " ".join("".join(r.choices(letters, k=5)) for _ in range(20))
    rows = [(make(a), b) for a, b in (("abcde", "x"), ("cdefg", "y")) for _ in range(60)] + [(None, "x"), ("***", "y"), ("abc", None)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    assert [model.predict(t)[0] for t in (make("abcde"), make("cdefg"), None, "12 **")] == ["x", "y", "und", "und"]
    kept = language_id.keep_known_languages(documents(spark, [make("abcde"), *ODD]), model)
    assert kept.count() >= 1 and None not in [r.text for r in kept.collect()]


def test_language_needs_letters_and_labels(spark):
    docs = documents(spark, ["some words", "² ½ ①", *ODD])
    for rows in (docs.limit(0), docs.withColumn("lang", F.lit(None).cast("string"))):
        model = language_id.train(rows)
        assert model.predict("some words") == ("und", 0.0) and language_id.keep_known_languages(docs, model).count() == 0
    model = language_id.train(docs)
    assert [model.predict(t)[0] for t in ("words", "² ½ ①", "12")] == ["en", "und", "und"]


def test_copies_do_not_fill_the_language_sample(spark):
    rows = [("the same text", "x")] * 500 + [(f"text number {i}", "x") for i in range(300)] + [("short", "y")]
    found = language_id._sample(spark.createDataFrame(rows, "text string, lang string"), 100).collect()
    assert len(found) == len({r.text for r in found}) == 101


def test_license_phrases_match_a_plain_search():
    index = license_scan.RareWordIndex({})
    phrase = [w.encode() for w in "cc by mit license gnu general public license apache license mit license cc by nc".split()]
    found = sorted((n.label, at) for n, at, _ in index.find(phrase) if n.is_name)
    assert found == [("apache", 8), ("cc-by", 0), ("cc-by", 12), ("gpl", 4), ("mit", 2), ("mit", 10)]
    assert index.find([]) == [] and "cc-by-nc" in {n.label for n, _, _ in index.find(phrase)}


def test_edited_counts_equal_a_full_count():
    counter = token_counts.PieceCounter(token_counts._ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    r = random.Random(1)
    for _ in range(400):
        text = "".join(r.choices("a  're\n1é.", k=r.randrange(300)))
        tree = token_counts.TokenTree.of(text, counter)
        for _ in range(4):
            start = r.randint(0, len(text))
            text, _ = tree.edit(text, start, min(len(text), start + r.choice([0, 1, 30])), r.choice(["", "x", " 'll  "]), counter)
            assert tree.total == sum(map(counter.count, counter.pattern.findall(text)))


def test_main_text_of_unseen_layouts(spark):
    pages = spark.createDataFrame([("<p>some words of a page</p>",), (None,), ("",), ("<p",)], "html string")
    trees = html_text.train(pages)
    layouts, right = html_text.Layouts([f"w{i}" for i in range(300)], 5), 0
    for _ in range(100):
        nodes = html_text.parse(layouts.page())
        main = [t for _, t in sorted(b for n in nodes for b in n.blocks) if t.startswith(layouts.MAIN)]
        right += html_text.decode(nodes, trees.margin(html_text.features(nodes))) == "\n\n".join(main)
    assert right >= 90
    assert [r[0] for r in pages.select(html_text.main_text(trees, F.col("html"))).collect()][1:3] == ["", ""]


# Pages written by hand, with the text a reader would call the article.
PARAGRAPHS = [
    "The river rose for three days before the lower bridge was closed to all traffic, the council said on Monday.",
    "Residents on both banks were asked to move their cars uphill and to keep cellar doors shut until the water falls.",
    "Engineers expect to inspect the pillars by the end of the week, and the bridge could open again soon after that.",
]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
MENU = '<nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About</a></li></ul></nav>'
PAGES = {
    "closed svg": f'{MENU}<svg class="i"/><article><h1>Bridge closed</h1>{BODY}</article>',
    "icons between paragraphs": f'{MENU}<article><h1>Bridge closed</h1><svg width="1"/>{BODY}<svg><path d="M0"/></svg></article>',
    "custom tag": f"<title-bar>News</title-bar><article><h1>Bridge closed</h1>{BODY}</article>",
    "page in a form": f'<form action="/"><input name="q"><label>Find</label>{MENU}<article><h1>Bridge closed</h1>{BODY}</article></form>',
    "loose menu": f'<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About</a><article><h1>Bridge closed</h1>{BODY}</article>',
}


def test_pages_written_by_hand(spark):
    trees = html_text.train(spark.createDataFrame([(BODY,)], "html string"))
    for name, page in PAGES.items():
        nodes = html_text.parse(f"<html><body>{page}</body></html>")
        text = html_text.decode(nodes, trees.margin(html_text.features(nodes)))
        expected = "\n\n".join(["Bridge closed", *PARAGRAPHS])
        assert text.removeprefix("News\n\n") == expected if name == "custom tag" else text == expected, (name, text)


def test_a_head_without_end_tag_hides_nothing():
    head = "<html><head><meta charset=utf-8><title>Name</title><script>'<p>code</p>'</script><style>p {}</style>"
    for end in ("</head><body>", "<body>", ""):
        nodes = html_text.parse(f"{head}{end}<article><p>First.</p><p>Second.</p></article>")
        assert [t for n in nodes for _, t in n.blocks] == ["First.", "Second."]


def test_scores_use_every_frequent_context_and_repeated_word(spark, tmp_path):
    """Against plain counting over words made up for the test, with more repeated words and rarer contexts than a fixed-size model holds."""
    r = random.Random(6)
    vocabulary = ["".join(p) for p in itertools.product("abcdefghijkl", "aeiou", "mnopqrst", "aeiou", "uvwxyz", "abcdefghijk")][:150_000]
    deck = vocabulary * 2
    r.shuffle(deck)
    texts = [" ".join(deck[i : i + 1000]) for i in range(0, len(deck), 1000)] + ["Zq zq", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in suffix_tree_lm.document_scores(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)

    split = [(t or "").lower().split() for t in texts]
    training = [words for i, words in enumerate(split) if zlib.crc32(str(i).encode()) % 5 != 1]
    runs, words = Counter(), Counter(w for t in training for w in t)
    for t in training:
        line = "\n" * 5 + " ".join(t) + "\n"
        runs.update(line[i - 5 : i + 1] for i in range(5, len(line)))
    following = defaultdict(Counter)
    for run, n in runs.items():
        for depth in range(6):
            following[run[5 - depth : 5]][run[5]] += n
    total = {c: sum(f.values()) for c, f in following.items()}
    gain = lambda c: sum(n * math.log(n / total[c] / (following[c[1:]][b] / total[c[1:]])) for b, n in following[c].items())
    kept = {c for c in following if c and total[c] >= suffix_tree_lm.LEAST_COUNT and gain(c) >= suffix_tree_lm.LEAST_GAIN}

    def spelt(context, byte):
        p = (following[""][byte] + 0.5) / (total[""] + 128)
        for c in (context[5 - d :] for d in range(1, 6)):
            p = (following[c][byte] + suffix_tree_lm.SMOOTHING * p) / (total[c] + suffix_tree_lm.SMOOTHING) if c in kept else p
        return p

    tokens = sum(words.values()) + len(training)
    drawn = sum(n for n in words.values() if n > 1)
    spelling, last = 1 - drawn / (sum(words.values()) + 1), len(training) / tokens
    for i in [0, 1, 2, 3, 4, 5, len(texts) - 3, len(texts) - 2, len(texts) - 1]:
        line, at, score = "\n" * 5 + " ".join(split[i]) + "\n", 5, 0.0
        for k, word in enumerate(split[i] or [""]):
            p = math.prod(spelt(line[j - 5 : j], line[j]) for j in range(at, at + len(word) + 1)) * spelling
            if words[word] > 1:
                p += words[word] / drawn * (1 - spelling) * (last if k == len(split[i]) - 1 else 1 - last)
            score, at = score + math.log10(p), at + len(word) + 1
        base = sum(math.log10(words[w] + 0.5) for w in split[i]) + math.log10(len(training) + 0.5)
        assert found[i].score == pytest.approx(score, rel=1e-6)
        assert found[i].base_score == pytest.approx(base - (len(split[i]) + 1) * math.log10(tokens + 0.5 * (len(words) + 2)), rel=1e-6)
        assert found[i].n_known == sum(words[w] > 0 for w in split[i]) + 1
