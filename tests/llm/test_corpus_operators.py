"""Corpus operators against brute-force versions, round trips and held-out labels, over small made-up rows."""

import itertools
import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dormancy.llm import chat_format, decontamination, language_model, packing, personal_data, simhash, toxicity
from dormancy.llm.components import components
from dormancy.llm.token_counts import count_tokens
from dormancy.llm.tokenizing import WordEncoder, load_tokenizer, tokenizer_path
from dormancy.llm.url_rules import judge_urls, url_host, url_path
from dormancy.llm.weighted_sampling import fingerprints, likeness

# Made up: NULL, empty and blank texts, repeated rows, odd characters, and one very long text.
ODD = [
    (1, None), (2, ""), (3, " \n "), (4, "one two three four"), (4, "one two three four"), (5, "É ΣΑΣ 中文 😀 <|endoftext|> x"),
    (6, "a.b..c it's 12"), (7, "word " * 30000),
]
WORDS = [f"{a}{b}{c}" for a in ("tal", "mor", "ven", "sup") for b in ("i", "o", "a") for c in ("ne", "rak", "st", "lum")]


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    """The odd rows as a stored table with extra columns whose names operators use themselves."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    rows = spark.createDataFrame(ODD, "doc_id long, text string")
    rows.selectExpr("*", "1 AS row", "'x' AS score", "2 AS block", "3 AS print").write.parquet(path)
    return spark.read.parquet(path)


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_formatted_chats_read_back_exactly(spark):
    # Made-up turns full of control strings.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", "\\<\\|", "<\\|im_end|>", "", None, "<<SYS>>\\\\[INST]"]
    rows = [(1, i, "assistant" if i % 2 else "us\ner", text) for i, text in enumerate(texts)]
    turns = chat_format.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    out = chat_format.format_chats(turns).select(
        chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.loss_text(F.col("formatted"), F.col("loss")).alias("loss"),
    )
    got = out.first()
    assert [(t.role, t.text) for t in got.turns] == [(role, text or "") for _, _, role, text in rows]
    assert got.loss == "".join(text or "" for text in texts[1::2])


@pytest.mark.parametrize(
    "record",
    [
        "named_struct('prompt', 'q', 'completion', 'a')",
        "named_struct('instruction', 'q', 'input', '', 'output', 'a')",
        "named_struct('messages', array(named_struct('role', 'user', 'content', 'q'), named_struct('role', 'assistant', 'content', 'a')))",
        "named_struct('conversations', array(named_struct('from', 'human', 'value', 'q'), named_struct('from', 'gpt', 'value', 'a')))",
    ],
)
def test_layouts_become_the_same_turns(spark, record):
    rows = spark.range(1).selectExpr("id AS conv_id", f"{record} AS r").select("conv_id", "r.*", F.lit(1).alias("extra"))
    turns = chat_format.canonical_turns(rows).orderBy("turn").collect()
    assert [tuple(t) for t in turns] == [(0, 0, "user", "q"), (0, 1, "assistant", "a")]


def test_one_table_may_mix_all_layouts(spark):
    # Made-up records, each filling the fields of one layout; the last two fit none.
    said = [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]
    told = [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]
    records = [
        {"turn": 0, "role": "user", "text": "q"}, {"turn": None, "role": "user", "text": None}, {"messages": said}, {"conversations": told},
        {"instruction": "q", "output": "a"}, {"prompt": "q", "completion": "a"}, {"prompt": "q", "response": "a"}, {"prompt": "q"},
        {"role": "user", "output": "a"}, {},
    ]
    fields = "conv_id long, turn long, role string, text string, messages array<struct<role: string, content: string>>, "
    fields += "conversations array<struct<`from`: string, value: string>>, instruction string, input string, output string, "
    fields += "prompt string, completion string, response string, source string"
    rows = spark.createDataFrame([{"conv_id": i, "source": "web", **record} for i, record in enumerate(records)], fields)
    turns = defaultdict(list)
    for conv, turn, role, text in sorted(chat_format.canonical_turns(rows).collect(), key=str):
        turns[conv].append((turn, role, text))
    both = [(0, "user", "q"), (1, "assistant", "a")]
    expected = {0: both[:1], 1: [(None, "user", "")], **dict.fromkeys(range(2, 7), both), 7: [both[0], (1, "assistant", "")]}
    assert turns == expected
    assert sorted(r.records for r in chat_format.unknown_layouts(rows).collect()) == [1, 1]


def test_token_counts_equal_the_tokenizer(odd):
    path = tokenizer_path("byte_bpe_50k.json")
    encode = load_tokenizer(path).encode
    expected = sorted((i, len((t or "").encode()), len(encode(t or "", add_special_tokens=False))) for i, t in ODD)
    assert sorted(map(tuple, count_tokens(odd, path).collect())) == expected


def test_word_encoder_equals_the_tokenizer():
    rng = random.Random(9)
    parts = ["İ", "BELEDİYESİ.", "ı", "Σ", "ΑΣ.", "é", "e\u0301", "ß", "a", "Word", "12", "3.4", ".", "?!", ",", "-", "'s", "中", "😀", " ", " ", "\n", "\t", "\u00a0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)] + ["İZMİR BELEDİYESİ.", ""]
    path = tokenizer_path("word_bpe_49k.json")
    plain = load_tokenizer(path).encode_batch(texts, add_special_tokens=False)
    found = WordEncoder(path).encode(pa.array(texts))
    assert [text for text, ids, want in zip(texts, found, plain) if ids.tolist() != want.ids] == []


def test_packing_keeps_every_piece_without_gaps(odd):
    rows = packing.pack_documents(odd, tokenizer_path("word_bpe_49k.json"), 64).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 64
    assert rows.sequence_id.nunique() == math.ceil(rows.length.sum() / 64)
    assert (rows.doc_id == 4).sum() == 2


def test_packing_is_optimal_on_small_cases():
    rng = np.random.default_rng(1)
    for _ in range(20):
        lengths = rng.integers(1, 11, 7)
        sequence, _ = packing.pack(lengths, 10)
        best = next(
            k
            for k in range(1, 8)
            for way in itertools.product(range(k), repeat=7)
            if np.bincount(way, lengths, k).max() <= 10
        )
        assert len(set(sequence)) == best


def test_simhash_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**63, 300, np.int64)
    near = prints[:100] ^ (np.int64(1) << rng.integers(0, 62, 100)) ^ (np.int64(1) << rng.integers(0, 62, 100))
    values = np.unique(np.concatenate([prints, near]))
    rows = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values)], "node long, print long")
    # Small groups and slots, so that every way of dealing them is taken.
    found = components(simhash.near_links(rows, 3, group_rows=16, task_rows=8)).toPandas()
    label = list(range(len(values)))
    for i, j in itertools.combinations(range(len(values)), 2):
        if int(values[i] ^ values[j]).bit_count() <= 3 and label[i] != label[j]:
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    assert dict(zip(found.node, found.component)) == {i: x for i, x in enumerate(label) if i != x}


def test_simhash_of_odd_rows(odd):
    rows = simhash.near_duplicates(odd).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == len(ODD) and groups[1] == groups[2] == groups[3] == 1 and groups[4] == 4
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(6)
    a, b, c = (sentence(rng, 60) for _ in range(3))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, a), (2, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (None, b), (2, c)], key=str)


def test_masks_see_equal_words_around_any_two_replaced():
    for replaced in itertools.combinations(range(decontamination.OVERLAP), decontamination.REPLACED):
        assert any(
            all(bit == "0" or start + i not in replaced for i, bit in enumerate(mask))
            for mask in decontamination.MASKS
            for start in range(decontamination.OVERLAP - len(mask) + 1)
        )


def test_passages_are_found_with_replaced_words(spark, odd):
    rng = random.Random(3)
    item = sentence(rng, 30).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    texts = [(1, "Intro, " + " ".join(item).upper()), (2, " ".join(changed[2:20])), (3, sentence(rng, 400)), (4, " ".join(item[:9]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.test_overlaps(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7)]
    assert decontamination.test_overlaps(odd, items).count() == 0


def test_passages_are_found_whatever_the_ids(spark, tmp_path):
    rng = random.Random(7)
    first, second, clean = (sentence(rng, 30) for _ in range(3))
    docs = spark.createDataFrame([(None, first), (5, second), (5, clean), (None, clean)], "doc_id long, text string")
    items = spark.createDataFrame([(7, first), (None, second)], "item_id long, text string")
    found = decontamination.test_overlaps(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(None, 7), (5, None)} and len(found) == 2
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(5, clean), (None, clean)} and len(kept) == 2


@pytest.mark.parametrize("size", range(8, 12))
def test_short_passages_are_found_whole(size):
    words = np.arange(100, 140, dtype=np.int32)
    item = words[20 : 20 + size]
    shared = [np.isin(decontamination.seeds(item.view(np.uint32), m), decontamination.seeds(words.view(np.uint32), m)) for m in range(3)]
    assert any(x.any() for x in shared)
    assert decontamination.equal_run(words, item, 20) == (20, size, size)
    assert decontamination.equal_run(np.where(words == 123, 0, words), item, 20) == (0, 0, 0)
    assert decontamination.equal_run(words[:27], item, 20) == (0, 0, 0)


def test_overlaps_equal_brute_force(spark):
    rng = random.Random(10)
    vocabulary = WORDS[:12]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(size))) for i, size in enumerate([3, 5, 6, 7, 8, 11, 12, 20, 40] * 2)]
    items += [(100, items[7][1]), (101, items[1][1])]
    docs = []
    for i in range(120):
        words = [rng.choice(WORDS[12:]) for _ in range(60)]
        item = rng.choice(items)[1].split()
        for at in rng.sample(range(len(item)), rng.randrange(3) if len(item) > 6 else rng.randrange(2)):
            item[at] = "changed"
        words[20:20] = item[rng.randrange(3) :]
        docs.append((i, " ".join(words)))

    def overlaps(text, item):
        text, item = text.split(), item.split()
        size = min(len(item), decontamination.OVERLAP)
        allowed = decontamination.REPLACED if len(item) >= size == decontamination.OVERLAP else 0
        return len(item) >= 5 and any(
            sum(a != b for a, b in zip(text[i : i + size], item[j : j + size])) <= allowed
            for i in range(len(text) - size + 1)
            for j in range(len(item) - size + 1)
        )

    distinct = {text: item for item, text in sorted(items, reverse=True)}
    expected = {(doc, item) for doc, text in docs for passage, item in distinct.items() if overlaps(text, passage)}
    found = decontamination.test_overlaps(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) > 40


def test_components_of_a_node_with_very_many_links(spark):
    star = [(i, 5000) for i in range(1, 3000)] + [(5000, 6000), (6001, 6000), (7000, 7001), (None, 3), (8, 8)]
    found = components(spark.createDataFrame(star, "a long, b long"))
    assert dict(map(tuple, found.collect())) == {**dict.fromkeys([*range(2, 3000), 5000, 6000, 6001], 1), 7001: 7000}


def test_personal_data_is_found_and_redacted(spark):
    # Made-up addresses, numbers and a made-up credential.
    text = 'é a.b@c.de, 1.2.3.4 or 1.2.3.400; +1 (2) 345-67890 card 4111 1111 1111 1111 token = "ab12cd34ef56ab12cd34ef56" end'
    rows = spark.createDataFrame([(1, text), (2, None), (3, "plain words")], "doc_id long, text string")
    found = personal_data.find_personal_data(rows)
    out = {r.doc_id: r for r in found.withColumn("clean", personal_data.redacted(F.col("text"), F.col("spans"))).collect()}
    kinds = [(s.kind, text[s.start : s.end]) for s in out[1].spans]
    assert kinds[:4] == [
        ("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (2) 345-67890"),
    ]
    assert out[1].clean.startswith("é [email], [ip] or 1.2.3.400; [phone] card [card] token")
    assert out[2].spans == [] and out[3].clean == "plain words"


def test_longest_url_rule_wins(spark):
    urls = ["http://A.b.com/x/y?q", "https://b.com/x", "ftp://b.com", "no url", None, "http://xb.com/x/"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    rules = spark.createDataFrame([("com", "/", "allow"), ("b.com", "/x/", "block")], "host string, path string, verdict string")
    pairs = rows.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    got = {(r.host, r.path): r.rule for r in judge_urls(pairs, rules).collect()}
    assert got == {
        ("a.b.com", "/x/y"): "b.com/x/", ("b.com", "/x"): "com/", ("b.com", ""): None, ("", ""): None, ("xb.com", "/x/"): "com/",
    }


def test_fingerprints_agree_as_often_as_texts_overlap(spark, odd):
    rng = random.Random(4)
    texts = [sentence(rng, 60) for _ in range(2)]
    texts += [" ".join(texts[0].split()[:40] + texts[1].split()[:20])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [r.fingerprint for r in fingerprints(rows, ["doc_id"], 512).orderBy("doc_id").collect()]
    bags = [{w: t.split().count(w) for w in t.split()} for t in texts]
    for i, j in itertools.combinations(range(3), 2):
        words = bags[i].keys() | bags[j].keys()
        low, high = (sum(f(bags[i].get(w, 0), bags[j].get(w, 0)) for w in words) for f in (min, max))
        got = spark.range(1).select(likeness(F.lit(prints[i]), F.lit(prints[j]))).first()[0]
        assert abs(got - low / high) < 0.09
    same = {r.doc_id: r.fingerprint for r in fingerprints(odd.dropDuplicates(["doc_id"]), ["doc_id"]).collect()}
    assert same[1] == same[2] != same[4]


def test_likeness_is_close_to_the_similarity_at_the_usual_size(spark):
    texts, expected = [], {}
    for pair in range(200):
        words, common = [f"w{pair}x{i}" for i in range(100)], 85 if pair % 2 else 70
        middle = (100 + common) // 2
        texts.append((pair, " ".join(words[:middle]), " ".join(words[:common] + words[middle:])))
        expected[pair] = common / 100
    rows = spark.createDataFrame(texts, "pair long, a string, b string")
    sides = rows.selectExpr("pair", "inline(array(struct('a' AS side, a AS text), struct('b' AS side, b AS text)))")
    prints = fingerprints(sides, ["pair", "side"]).groupBy("pair").pivot("side", ["a", "b"]).agg(F.first("fingerprint"))
    got = prints.select("pair", likeness(F.col("a"), F.col("b")).alias("likeness")).collect()
    errors = np.array([r.likeness - expected[r.pair] for r in got])
    assert len(errors) == 200 and np.sqrt(np.mean(errors**2)) < 0.05


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(5)
    model = language_model.HiddenMarkovModel.from_counts(rng.random(3 + 9 + 3 * language_model.CLASSES), 3)
    seen = np.array([1, 5, 7, 255], np.uint8)
    total = 0.0
    for path in itertools.product(range(3), repeat=4):
        total += model.first[path[0]] * np.prod([model.following[a, b] for a, b in zip(path, path[1:])]) * np.prod(
            [model.emitted[s, o] for s, o in zip(path, seen)]
        )
    assert math.isclose(model.log_likelihoods([seen, seen[:1]])[0], math.log(total))


def test_expected_counts_sum_over_all_state_paths():
    rng = np.random.default_rng(6)
    model = language_model.HiddenMarkovModel.from_counts(rng.random(3 + 9 + 3 * language_model.CLASSES), 3)
    seen = np.array([1, 5, 5, 255], np.uint8)
    first, pairs, emitted, total = np.zeros(3), np.zeros((3, 3)), np.zeros((3, language_model.CLASSES)), 0.0
    for path in itertools.product(range(3), repeat=4):
        chance = model.first[path[0]] * np.prod([model.following[a, b] for a, b in zip(path, path[1:])])
        chance *= np.prod([model.emitted[s, o] for s, o in zip(path, seen)])
        total += chance
        first[path[0]] += chance
        np.add.at(pairs, (path[:-1], path[1:]), chance)
        np.add.at(emitted, (path, seen), chance)
    expected = np.concatenate([first, pairs.ravel(), emitted.ravel()]) / total
    assert np.allclose(model.expected_counts([seen], np.array([False])), expected, atol=1e-5)


def test_segments_of_long_texts_lose_no_state_change_and_repeat_no_word():
    rng = np.random.default_rng(7)
    model = language_model.HiddenMarkovModel.from_counts(rng.random(3 + 9 + 3 * language_model.CLASSES), 3)
    texts = [rng.integers(0, 256, n).astype(np.uint8) for n in (1, 4, 5, 8, 23)]
    parts, continued = language_model.segments(texts, 4)
    counts = model.expected_counts(parts, continued)
    assert math.isclose(counts[:3].sum(), 5, rel_tol=1e-4)
    assert math.isclose(counts[3:12].sum(), sum(len(t) - 1 for t in texts), rel_tol=1e-4)
    seen = counts[12:].reshape(3, language_model.CLASSES).sum(axis=0)
    assert np.allclose(seen, np.bincount(np.concatenate(texts), minlength=language_model.CLASSES), atol=1e-4)


def test_likelihoods_of_odd_rows(odd):
    rows = language_model.score_documents(odd.withColumn("training", F.col("doc_id") != 6), rounds=2).collect()
    assert len(rows) == len(ODD) and all(np.isfinite([r.score, r.base_score]).all() for r in rows)
    assert {r.doc_id: r.n_tokens for r in rows}[1] == 1


def test_word_kernel_equals_a_sum_over_common_subsequences():
    def weights(word):
        """The weight of each subsequence of a marked word, and the length by which kernel values are scaled."""
        marked, out, squares = f"<{word}>", defaultdict(float), 0.0
        for i, j, k in itertools.combinations(range(len(marked)), 3):
            if k - i <= toxicity.REACH:
                out[marked[i], marked[j], marked[k]] += toxicity.DECAY ** (k - i + 1)
                squares += toxicity.DECAY ** (2 * (k - i + 1))
        return out, math.sqrt(squares) + 1e-9

    words = ["moron", "morron", "mo", "table", "a", "", "stable"]
    vectors, rows = toxicity.subsequence_vectors(words[:4])
    got = toxicity.subsequence_sums(words, vectors, rows)
    for (i, (x, a)), (j, (y, b)) in itertools.product(enumerate(map(weights, words)), enumerate(map(weights, words[:4]))):
        assert math.isclose(got[i, j], sum(x[t] * y[t] for t in x) / (a * b), abs_tol=1e-4), (words[i], words[j])


def test_toxicity_learns_from_whole_long_words():
    # Made-up long words, some of which end in a mild insult.
    texts = ["he" * 20 + w + ("moron" if i % 4 == 0 else "") for i, w in enumerate(WORDS * 4)]
    toxic = np.array([t.endswith("moron") for t in texts])
    model = toxicity.fit(texts, toxic)
    words, codes, bounds = toxicity.text_words(pa.array(texts))
    found = model.score(toxicity.top_margins(model.word_margins(words), codes, bounds)) >= 0.5
    assert (found == toxic).mean() > 0.9


def test_repeated_ids_and_missing_values_in_training(spark):
    # Made-up sentences with one mild insult.
    rows = [(i % 60, f"{w} {'moron ' if i % 60 % 4 == 0 else ''}{w}s") for i, w in enumerate(WORDS * 5)]
    documents = spark.createDataFrame([*rows, (None, "moron"), (1, None)], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i in range(60)), (0, 1), (None, 1), (2, None)], "doc_id long, toxic int")
    assert toxicity.train(documents, labels).word_margins(["moron"])[0] > 0


def test_toxicity_on_held_out_labels(spark, data_dir):
    scored = toxicity.toxicity_scores(spark, os.path.join(data_dir, "sf0.1"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.1", "labels.parquet"))
    held = scored.where("held_out").join(labels, "doc_id").groupBy("predicted", "toxic").count().collect()
    n = {(r.predicted, r.toxic): r["count"] for r in held}
    assert n[1, 1] / (n[1, 1] + n.get((0, 1), 0)) > 0.75
    assert n.get((1, 0), 0) / (n[0, 0] + n.get((1, 0), 0)) < 0.03


def test_toxicity_of_spaced_letters_and_odd_rows(odd):
    # Made-up sentences with one mild insult.
    texts = [f"{w} {'moron ' if i % 4 == 0 else ''}{w}s" for i, w in enumerate(WORDS * 4)]
    model = toxicity.fit(texts, np.array(["moron" in t for t in texts]))
    margins = model.word_margins(["moron", "morron", "talist"])
    assert margins[0] > 0 and margins[1] > margins[2]
    assert toxicity.with_toxicity(odd, model).count() == len(ODD)
