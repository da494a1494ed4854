"""Text operators against brute force, round trips and odd rows. All texts and data are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm import contamination, embeddings, packing, personal_data, personal_patterns, quality, sharding, simhash, token_counts, toxicity, urls
from marketframe.llm.components import connected_components
from marketframe.llm.personal_data import find_personal_data, mask_personal_data, redaction_edits, training_windows
from marketframe.llm.tagger import SpanTagger

DOCS = "doc_id bigint, text string, lang string, source string, label string, key string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not os.path.isdir(TOKENIZERS), reason="TOKENIZER_DIR names no folder")


def docs(spark, texts):
    return spark.createDataFrame([(k, t, "en", None if k % 3 else "a", "x", None) for k, t in enumerate(texts)], DOCS)


def prose(rng, words):
    return " ".join(rng.choice(["river", "stone", "green", "walks", "under", "bright", "paper", "seven"]) + rng.choice("abcdefgh") for _ in range(words))


ODD = [None, "", " \n\t", "one", "one", "two words", "é" * 5000, "a " * 20000, "\x00 \u2028 x"]


def test_components_follow_long_chains(spark):
    order = list(range(60))
    random.Random(4).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (7, 7)], "a bigint, b bigint")
    found = {r.id: r.component for r in connected_components(links, "test").collect()}
    assert found == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}
    assert connected_components(links.limit(0), "test").isEmpty()


def test_covering_masks_miss_no_pair():
    rng, masks = random.Random(1), simhash.covering_masks(3)
    for _ in range(3000):
        apart = sum(1 << k for k in rng.sample(range(64), 3))
        assert any(apart & m & (2**64 - 1) == 0 for m in masks)


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [prose(rng, 400) for _ in range(12)]
    texts += [t.replace("river", "rivers", 1) for t in texts[:8]] + texts[:3] + ODD
    rows = {r.doc_id: r for r in simhash.simhash_near_copies(docs(spark, texts), block=4).collect()}
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    groups = list(range(len(texts)))
    for _ in texts:
        groups = [min(groups[j] for j, q in enumerate(prints) if ((p ^ q) & (2**64 - 1)).bit_count() <= 3) for p in prints]
    assert [rows[k].component_id for k in range(len(texts))] == groups
    assert [rows[k].fingerprint for k in range(len(texts))] == prints
    assert simhash.simhash_near_copies(docs(spark, ["x"]).limit(0)).isEmpty()


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((30, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(0, 0.03, (20, 16)), np.repeat(base[:1], 6, 0)])
    labels = [k % 2 if k < 50 else 0 for k in range(len(vectors))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = [(k, [float(x) for x in v], c) for k, (v, c) in enumerate(zip(vectors, labels))] + [(100 + k, v, 0) for k, v in enumerate(odd)] + [(200, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r for r in embeddings.embedding_near_copies(table, block=8).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    assert [found[k].n_links for k in range(len(vectors))] == (close.sum(1) - 1).tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k in [*range(100, 106), 200])
    assert found[50].component_id == 0 and not found[50].kept


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = spark.range(403).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 60, "big").when(F.col("id") < 200, (F.col("id") % 40).cast("string")).alias("text"))
    placed = sharding.balanced_shards(rows, "text", 10).toPandas()
    assert sorted(placed.groupby("shard").size()) == [40] * 7 + [41] * 3
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))
    small = placed[placed.text.notna() & (placed.text != "big")]
    assert small.groupby("text").shard.nunique().mean() < 1.2
    assert placed[placed.text == "big"].shard.nunique() <= 4
    assert sharding.balanced_shards(rows.limit(0), "text", 10).isEmpty()
    assert sharding.balanced_shards(rows.limit(3), "text", 10).count() == 3


def test_shards_cut_no_group_that_fits(spark):
    pairs = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("id div 2").alias("text"))
    mixed = spark.range(4000).select(F.col("id").alias("doc_id"), F.floor(F.sqrt("id")).alias("text"))
    for rows in (pairs, mixed):
        placed = sharding.balanced_shards(rows, "text", 10).toPandas()
        assert all(sorted(g.slot) == list(range(400)) for _, g in placed.groupby("shard"))
        assert (placed.groupby("text").shard.nunique() > 1).sum() <= (0 if rows is pairs else 9)


@needs_tokenizers
def test_packed_pieces_give_back_every_token(spark):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    texts = [*ODD, "It's, A. <|STARTOFTEXT|> <|endoftext|>, b.", "a.,b é, É. 'S. x's, q.. w,. 5, 5.", prose(random.Random(5), 9000)]
    pieces = packing.pack_documents(docs(spark, texts), path, 2).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        own = pieces[pieces.doc_id == k].sort_values("start")
        ids = [i for data in own.ids for i in np.frombuffer(data, "<u4")]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(n & (n - 1) == 0 and n <= 4096 for n in own.length)
    assert pieces.sequence_id.is_unique


@needs_tokenizers
def test_edited_counts_equal_a_full_count(spark):
    rng, path = random.Random(6), f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    encoder = token_counts.byte_encoder(path)
    for _ in range(60):
        text = prose(rng, rng.choice([0, 1, 300, 900]))
        lengths, at, counts = token_counts.cut_leaves(text), 0, []
        for n in lengths:
            counts.append(len(encoder.encode_ordinary(text[at : at + n])))
            at += n
        places = sorted(rng.randrange(len(text) + 1) for _ in range(6))
        edits = [(a, b, rng.choice(["", " ", "xyz", "1 2", "é\n"])) for a, b in zip(places[::2], places[1::2])]
        changed, lengths, nodes, _ = token_counts.edited_tree(encoder, text, lengths, token_counts.summed(counts), edits)
        expected, here = "", 0
        for a, b, new in edits:
            expected, here = expected + text[here:a] + new, b
        assert changed == expected + text[here:] and sum(lengths) == len(changed)
        assert nodes[0] == len(encoder.encode_ordinary(changed))
    table = docs(spark, [*ODD, "write to ann.lee@example.org today"])
    trees = token_counts.token_trees(table, path)
    assert trees.count() == len(ODD) + 1 and trees.where("tokens = 0").count() == 2
    again = token_counts.recounted(redaction_edits(table), trees, path).collect()
    assert [r.text for r in again] == ["write to [EMAIL] today"]


def test_personal_data_patterns_and_masks(spark):
    text = "mail a.b@c.org, call +1 (555) 010-9999 or 10.0.0.256 and 10.0.0.7; card 4111 1111 1111 1111, not 4111 1111 1111 1112"
    spans = [(k, text[a:b]) for k, a, b in personal_patterns.pattern_spans(text)]
    assert spans == [("email", "a.b@c.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert personal_patterns.pattern_spans("1" * 200_000 + "@" * 3) == []
    table = docs(spark, [*ODD, text])
    masked = mask_personal_data(table, None)
    assert masked.columns == table.columns
    assert "[EMAIL]" in masked.where(F.col("doc_id") == len(ODD)).first().text
    assert find_personal_data(table, None).where("spans != ''").count() == 1


def test_pattern_spans_equal_plain_searches():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(21)
    bits = ["1", "25", "4111 1111 1111 1111", "+1 555 0100 22", "10.0.0.7", "a.b@c.org", "@", ".", "-", " ", "+", "é", "x", "(", "٣"]
    for _ in range(5000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 14)))
        found = [(kind, m.start(), m.end()) for kind, pattern in plain.items() for m in re.finditer(pattern, text) if personal_patterns.plausible(kind, m[0])]
        assert personal_patterns.pattern_spans(text) == found


def test_trained_tagger_finds_unseen_spellings(spark):
    """At least four in five addresses, numbers and cards in forms that no pattern covers, and nothing in clean texts."""
    rng = random.Random(22)

    def card():
        number = "4" + "".join(rng.choices("0123456789", k=14))
        return next(number + c for c in "0123456789" if personal_patterns.luhn(number + c))

    def line(datum):
        return f"{prose(rng, 12)} {rng.choice(['write to', 'call', 'paid by', 'see'])} {datum} {prose(rng, 8)} in {rng.randint(1900, 2030)}, part {rng.randint(1, 99)}."

    email = lambda: (f"{rng.choice(['ann', 'lee', 'kim', 'joe'])}.{prose(rng, 1)}{rng.randint(1, 99)}", f"{prose(rng, 1)}.example.{rng.choice(['org', 'com'])}")
    phone = lambda: f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    # Data that teach stand behind 30,000 characters of text in some documents.
    taught = [line(rng.choice(["@".join(email()), "+1 " + phone(), card(), "nobody"])) for _ in range(600)]
    taught = [("long ago " * 4000 if k % 100 == 0 else "") + t for k, t in enumerate(taught)]
    tagger = personal_data.train_tagger(docs(spark, [*ODD, *taught]))
    made = [datum for _ in range(40) for datum in (" @ ".join(email()), phone(), "/".join(re.findall("....", card())))]
    texts = [line(datum) for datum in made]
    rows = find_personal_data(docs(spark, texts + [line("nobody") for _ in range(100)]), tagger).collect()
    found = [r.doc_id for r in rows if r.doc_id < len(made) and made[r.doc_id] in [texts[r.doc_id][slice(*map(int, s.split(":")[1:]))] for s in r.spans.split(",") if s]]
    assert len(found) > 0.8 * len(made)
    assert not any(r.spans for r in rows if r.doc_id >= len(made))
    assert personal_data.train_tagger(docs(spark, ODD)) is None and personal_data.train_tagger(docs(spark, taught).limit(0)) is None


def test_long_addresses_are_found_whole(monkeypatch):
    address = "anna." * 12 + "lee @ " + "mail-" * 14 + "host.example.org"
    text = f"write to {address}. Thanks"
    sign = text.index("@")
    assert any(a <= 9 and b >= 9 + len(address) for a, b in personal_data._regions(text))
    monkeypatch.setattr(personal_data, "tagged_spans", lambda tagger, texts: [[("email", sign - 20, sign + 60)]])
    [(_, spans)] = personal_data.personal_spans(SpanTagger(9), [text])
    assert [text[a:b] for _, a, b in spans] == [address]


def test_tagger_gradient_and_learning():
    rng = np.random.default_rng(0)
    tagger = SpanTagger(3, hidden=4)
    chars, tags = rng.integers(0, 98, (7, 5)), rng.integers(0, 3, (7, 5))
    _, grads = tagger.gradient(chars, tags)
    for name, at in (("moves", (1, 2)), ("out", (3, 1)), ("forward_state", (2, 5)), ("backward_in", (chars[3, 2], 9))):
        losses = []
        for step in (1e-5, -2e-5):
            tagger.weights[name][at] += step
            losses.append(tagger.gradient(chars, tags)[0])
        tagger.weights[name][at] += 1e-5
        assert abs((losses[0] - losses[1]) / 2e-5 - grads[name][at]) < 1e-5
    texts = [f"see {'abcdef'[k % 6]} call +1 (555) 010-{1000 + k} soon, version {k}.0" for k in range(80)]
    cut = [part for text in texts for part in training_windows(text, 10)]
    windows, marks = (np.concatenate([part[k] for part in cut]).T.astype(int) for k in (1, 2))
    learner = SpanTagger(9, hidden=8)
    learner.fit(windows, marks, 120)
    scores = learner.emissions(windows)
    right = np.mean([(learner.best_tags(scores[:, k]) == marks[:, k]).mean() for k in range(windows.shape[1])])
    assert right > 0.95


def fewest_edits(item, text):
    """Edits between the item and the part of the text that is most like it."""
    costs = [0] * (len(text) + 1)
    for row, char in enumerate(item, 1):
        last, costs[0] = costs[0], row
        for k, other in enumerate(text, 1):
            last, costs[k] = costs[k], min(last + (char != other), costs[k] + 1, costs[k - 1] + 1)
    return min(costs)


def test_benchmark_matches_equal_full_alignment(spark):
    rng = random.Random(23)
    items = [prose(rng, words) for words in (2, 4, 6, 9) for _ in range(4)]

    def changed(item):
        letters = list(item)
        for _ in range(rng.randint(0, len(item) // 7)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "q", "zz"])
        return "".join(letters)

    texts = [prose(rng, rng.randint(0, 4)) + changed(rng.choice(items)) + prose(rng, rng.randint(0, 4)) for _ in range(120)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in contamination.benchmark_passages(docs(spark, texts), bench).collect()}
    edits = {(d, k): fewest_edits(item, text) for d, text in enumerate(texts) for k, item in enumerate(items)}
    assert found == {(d, k): n for (d, k), n in edits.items() if n <= contamination.edit_budget(len(items[k]))}


def test_short_benchmark_items_are_found_as_whole_words(spark):
    bench = spark.createDataFrame([(1, " 42 "), (2, "No"), (3, "a b"), (4, "b c"), (5, "  "), (6, "é"), (7, "42")], "item_id bigint, text string")
    texts = [None, "nothing 142 a bc", "It is 42.", "NO", "a b\tc", "x é", "  "]
    found = {(r.doc_id, r.item_id, r.start, r.end, r.edits) for r in contamination.benchmark_passages(docs(spark, texts), bench).collect()}
    assert found == {(2, 1, 6, 8, 0), (2, 7, 6, 8, 0), (3, 2, 0, 2, 0), (4, 3, 0, 3, 0), (4, 4, 2, 5, 0), (5, 6, 2, 3, 0)}


def test_benchmark_passages_are_found_within_long_texts(spark):
    rng = random.Random(8)
    item = prose(rng, 30)
    letters = list(item)
    for _ in range(len(item) // 12):
        letters[rng.randrange(len(letters))] = rng.choice(["", "q", "zz"])
    texts = [*ODD, prose(rng, 200) + "\n" + item.upper() + " " + prose(rng, 50), "".join(letters), item[: len(item) // 2], prose(rng, 300)]
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "short")], "item_id bigint, text string")
    found = {r.doc_id: r for r in contamination.benchmark_passages(docs(spark, texts), bench).collect()}
    assert set(found) == {len(ODD), len(ODD) + 1}
    row = found[len(ODD)]
    assert row.edits == 0 and texts[row.doc_id][row.start : row.end].lower() == item
    assert contamination.benchmark_passages(docs(spark, texts), bench.limit(0)).isEmpty()


def test_toxic_words_are_learned_and_inflections_found(spark):
    rng = random.Random(9)
    toxic = lambda k: k % 4 == 0
    texts = [prose(rng, 40) + (f" grumpk{rng.choice('aeiou')} " if toxic(k) else " ") + prose(rng, 10) for k in range(400)]
    labels = spark.createDataFrame([(k, int(toxic(k))) for k in range(400)], "doc_id bigint, toxic int")
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(5))
    scored = toxicity.toxicity_scores(docs(spark, [*texts, *ODD, prose(rng, 30) + " grumpky"]), labels, fold).withColumn("fold", fold).toPandas()
    held = scored[(scored.fold == 0) & (scored.doc_id < 400)]
    assert ((held.score >= 0.5) == (held.doc_id % 4 == 0)).mean() > 0.97
    assert scored.score.between(0, 1).all()
    clean = held[held.doc_id % 4 > 0].score
    assert scored[scored.doc_id == 400 + len(ODD)].score.iloc[0] > clean.quantile(0.98)


def test_rare_toxic_words_count_beside_a_million_common_grams(spark):
    rng = random.Random(12)
    common = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(500)) for _ in range(320)]
    texts = ["zqxzqj", "zqxzqj", *common * 3]
    labels = spark.createDataFrame([(k, int(k == 1)) for k in range(1, len(texts))], "doc_id bigint, toxic int")
    fold = F.when(F.col("doc_id") == 0, 0).otherwise(2)
    scored = toxicity.toxicity_scores(docs(spark, texts), labels, fold)
    # Without the grams that only the one toxic text holds it would be about 9.
    assert scored.where("doc_id = 0").first().total_ratio > 12


def test_labels_that_do_not_set_the_curve_are_counted(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "CALIBRATION_ROWS", 10)
    rng = random.Random(13)
    texts = [prose(rng, 20) + (" grumpk" if k % 2 else "") for k in range(60)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)], "doc_id bigint, toxic int")
    scored = toxicity.toxicity_scores(docs(spark, texts), labels, F.when(F.col("doc_id") < 2, 0).otherwise(1))
    totals = {r.doc_id: r.total_ratio for r in scored.where("doc_id < 2").collect()}
    assert totals[1] > totals[0] + 1


def test_quality_keeps_prose_and_drops_junk(spark):
    rng = random.Random(10)
    texts = [prose(rng, 80) if k % 3 else " ".join(["same"] * 60) + " $$$ ###" for k in range(150)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(0, 150, 2)], "doc_id bigint, quality int")
    rated = quality.quality_scores(docs(spark, [*texts, *ODD]), labels).toPandas()
    assert len(rated) == len(texts) + len(ODD)
    assert (rated[rated.doc_id < 150].kept == (rated[rated.doc_id < 150].doc_id % 3 > 0)).all()
    assert quality.quality_scores(docs(spark, texts), labels.limit(0)).where("not kept").isEmpty()


def test_url_rules_and_mined_tokens(spark):
    addresses = [None, "", "no scheme", "HTTP://A.Example.ORG/es/1?x", "http://org", "x://badorg/", "http://b.example.org/en/12#y"]
    addresses += [f"http://h{k % 7}.example.com/{'de' if k % 2 else 'fr'}/{k}" for k in range(40)] + ["http://new.example.net/de/901", "http://new.example.net/fr/902"]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id bigint, url string")
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    rows = {r.page_id: r for r in urls.filter_urls(pages, rules).collect()}
    assert [rows[k].rule for k in range(7)] == [None, None, None, "example.org/es/", None, None, "example.org/en/1"]
    assert (rows[3].host, rows[3].path, rows[4].host, rows[4].path) == ("a.example.org", "/es/1", "org", "")
    assert [rows[k].verdict for k in (0, 47, 48)] == ["allow", "block", "allow"]
    assert urls.filter_urls(pages.limit(0), rules).isEmpty()


def test_repeated_rows_and_missing_ids_change_no_other_result(spark):
    rules = {"good.example/": "allow", "bad.example/": "block"}
    pages = [(k, f"http://{'bad' if k % 2 else 'good'}.example/{'casino/play' if k % 2 else 'news/today'}/{k}") for k in range(60)]
    pages += [(100, "http://other.example/casino/play/x")] * 3 + [(None, "http://other.example/casino/play/y"), (101, None)]
    found = urls.filter_urls(spark.createDataFrame(pages, "page_id bigint, url string"), rules).collect()
    assert len(found) == len(pages) and all(r.verdict == "block" for r in found if r.page_id == 100 or (r.page_id is None))

    near = [[1.0, 0.0, 0.01 * k] for k in range(3)]
    vectors = [(k, v, 1) for k, v in enumerate(near)] + [(1, near[1], 1), (None, near[2], 1), (9, [0.0, 1.0, 0.0], 1), (9, [0.0, 0.0, 1.0], 1), (None, [0.0, 1.0, 1.0], 1)]
    found = embeddings.embedding_near_copies(spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id is None, r.vec_id or 0, r.n_links, r.component_id) for r in found if r.n_links) == [(False, 0, 4, 0), (False, 1, 4, 0), (False, 1, 4, 0), (False, 2, 4, 0), (True, 0, 4, 0)]
    assert sorted((r.vec_id or 0, r.kept) for r in found if not r.n_links) == [(0, False), (9, True), (9, True)]


@needs_tokenizers
def test_recounting_keeps_repeated_rows_apart(spark):
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    rows = [(1, "write to a@b.example now"), (1, "write to a@b.example now"), (1, "another text of 10.1.2.3"), (None, "mail c@d.example"), (2, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    trees = token_counts.token_trees(table, ranks)
    found = token_counts.recounted(redaction_edits(table), trees, ranks).collect()
    encoder = token_counts.byte_encoder(ranks)
    assert sorted(r.doc_id or 0 for r in found) == [0, 1, 1, 1]
    assert all(r.tokens == len(encoder.encode_ordinary(r.text)) and "example" not in r.text for r in found)
