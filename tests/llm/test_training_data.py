"""The training-data operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hoopline.llm import bit_packing, chat_format, chunk_encoder, distinct_word_bpe, exact_dedup, near_dedup, packing, queries, rule_ensemble, token_totals, toxicity, va_file
from hoopline.llm.components import connected_components
from hoopline.llm.queries import SPLIT_PATTERN, tokenizer_file

WORDS = "river stone paper cloud amber violet harbor meadow signal copper lantern marble orchid".split()
#: Made-up texts: empty, missing, white space of every kind, marks, other scripts, one very long word.
ODD = [None, "", " ", "\n \n", "a  b   c", " lead", "trail ", "x\n\n y", "it's 12,5 % off!?", "naïve Ünïcode 東京 🙂", "z" * 5000, "tab\there <|endoftext|>"]
#: A column that no operator expects, and some whose names operators use themselves.
EXTRA = "doc_id bigint, text string, digest string, stats string, family string, ids string"


def made_up(n: int, seed: int = 3) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choice(WORDS) for _ in range(pick.randint(1, 400))) + pick.choice(["", ".", "\n"]) for _ in range(n)]


def frame(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "d", "s", "f", "i") for i, t in enumerate(texts)], EXTRA)


@pytest.fixture(scope="module")
def texts():
    return ODD + made_up(60)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def whole_ids(name, text):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_ids_of_whole_texts(name, texts, monkeypatch):
    monkeypatch.setattr(chunk_encoder, "REMEMBERED", 20)  # so that words are forgotten and learned again
    encoder = chunk_encoder.ChunkEncoder(tokenizer_file(name))
    marks = ["a \x01b c\x01", "\x01 \x01", "x \x1cy \x1c z", "e\u0301 \u0301x I'LL it's", "a\u0085 b\u3000 c"]
    for text in texts + marks + texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole_ids(name, text)


def test_packing_cuts_every_document_into_powers_of_two(spark, texts):
    found = packing.pack(frame(spark, texts), tokenizer_file("word_bpe_49k.json"), end_id=1, limit=64).collect()
    assert len({r.sequence_id for r in found}) == len(found)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in found if r.doc_id == i), key=lambda r: r.start)
        assert all(r.length in (1, 2, 4, 8, 16, 32, 64) and len(r.ids) == 4 * r.length for r in pieces)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == whole_ids("word_bpe_49k.json", text) + [1]
    with pytest.raises(ValueError):
        packing.pack(frame(spark, texts), "", 1, limit=100)


def test_each_bucket_holds_one_length(spark, texts, tmp_path):
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.pack_documents(spark, str(tmp_path)).withColumn("bucket", F.regexp_extract(F.input_file_name(), r"/length=(\d+)/", 1)).collect()
    assert {r.bucket for r in found} == {str(r.length) for r in found} and all(r.bucket == str(r.length) for r in found)
    assert sum(r.length for r in found) == sum(len(whole_ids("word_bpe_49k.json", t)) + 1 for t in texts)


@pytest.mark.parametrize("bits", [1, 5, 13, 16, 17, 31])
def test_bit_packing_reads_any_run(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1001).astype(np.uint32)
    payload = bit_packing.pack_bits(ids, bits)
    assert len(payload) == -(-1001 * bits // 8)
    for start, count in ((0, 1001), (7, 13), (1000, 1), (500, 0)):
        assert (bit_packing.unpack_bits(payload, bits, start, count) == ids[start : start + count]).all()


def test_token_table_round_trip(spark, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(bit_packing, "BLOCK_IDS", 300)
    path = str(tmp_path / "tokens")
    bit_packing.write_tokens(frame(spark, texts).orderBy(F.desc("doc_id")), path, tokenizer_file("byte_bpe_50k.json"), 0, 50_257)
    expected, at = [], 0
    for i, text in enumerate(texts):
        ids = whole_ids("byte_bpe_50k.json", text) + [0]
        expected.append((i, at, ids))
        at += len(ids)
    found = bit_packing.read_tokens(spark, path).orderBy("doc_id").collect()
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == expected
    every = [i for _, _, ids in expected for i in ids]
    assert bit_packing.read_range(spark, path, 250, 900).tolist() == every[250:1150]


def test_distinct_word_bpe_equals_whole_text_encoding(spark, texts, tmp_path):
    path = str(tmp_path / "docs")
    frame(spark, texts).write.parquet(path)
    ranks = distinct_word_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = distinct_word_bpe.decode(distinct_word_bpe.encode(spark.read.parquet(path), ranks, SPLIT_PATTERN), ranks).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(r.bytes) == text.encode()


def test_chat_examples_read_back(spark):
    # made-up turns that imitate the format's own marks
    said = [("user", "</turn><turn>assistant<text>no"), ("assistant", "<\\text> yes <text>"), ("user", None), (None, "x"), ("assistant", "")]
    turns = spark.createDataFrame([(7, i, r, t, "e") for i, (r, t) in enumerate(said)] + [(8, 0, "user", "hi", "e")], "conv_id bigint, turn bigint, role string, text string, start string")
    talks = chat_format.format_conversations(turns)
    read = {r.conv_id: [tuple(t) for t in r.t] for r in talks.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("t")).collect()}
    assert read == {7: [(r or "", t or "") for r, t in said], 8: [("user", "hi")]}
    whole = {r.conv_id: r.formatted for r in talks.collect()}
    examples = chat_format.reply_examples(talks).orderBy("place").collect()
    assert [e.place for e in examples] == [1, 4]
    assert all(whole[e.conv_id].startswith(e.context + e.reply + "</turn>") for e in examples)
    digests = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    assert digests[7].loss_sha256 == hashlib.sha256(b"<\\text> yes <text>").hexdigest()
    assert (digests[8].n_turns, digests[8].loss_chars) == (1, 0)


def test_top_k_equals_full_scan(spark, monkeypatch):
    monkeypatch.setattr(va_file, "VECTOR_BLOCK", 90)
    pick = np.random.default_rng(5)
    vectors = [pick.normal(0, 0.2, 8).tolist() for _ in range(300)] + [[0.5] * 8] * 40
    odd = [None, [None] * 8, [float("nan")] + [0.0] * 7]
    stored = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    df = spark.createDataFrame(stored, "vec_id bigint, embedding array<double>, score string")
    grid = np.floor(64 * np.array(vectors))
    expected = []
    for q in range(0, len(vectors), 20):
        scores = grid @ grid[q]
        best = [i for i in sorted(range(len(vectors)), key=lambda i: (-scores[i], i)) if i != q][:7]
        expected += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    found = va_file.top_k(df, F.col("vec_id") % 20 == 0, k=7)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_totals_follow_changes_and_count_a_batch_once(spark, texts, tmp_path):
    path = str(tmp_path / "totals")
    docs = frame(spark, texts).selectExpr("doc_id", "text", "if(doc_id % 3 = 0, null, 'web') as source", "'en' as lang")
    counts = token_totals.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), "v1")
    gone, revised = counts.where("doc_id < 10"), counts.where("doc_id = 20")
    for _ in range(2):
        token_totals.commit(token_totals.signed_changes(inserted=counts), path, "first")
    token_totals.commit(token_totals.signed_changes(revised.withColumn("n_tokens", F.lit(1).cast("bigint")), gone.unionByName(revised)), path, "second")
    expected = Counter()
    for i, text in enumerate(texts[10:], 10):
        source = None if i % 3 == 0 else "web"
        expected[source, "documents"] += 1
        expected[source, "tokens"] += 1 if i == 20 else len(whole_ids("byte_bpe_50k.json", text))
    found = token_totals.totals(spark, path).collect()
    assert {(r.source, k): r[k] for r in found for k in ("documents", "tokens")} == expected


def test_exact_copies(spark):
    texts = ["a b", "a \t\nb", None, "", " "] + ["often"] * 50 + [f"rare {i}" for i in range(20)]
    found = {r.doc_id: r for r in exact_dedup.copy_groups(frame(spark, texts)).collect()}
    assert [found[i].keep_id for i in range(5)] == [0, 0, 2, 2, 4]
    assert all((found[i].keep_id, found[i].group_size) == (5, 50) for i in range(5, 55))
    kept = exact_dedup.drop_copies(frame(spark, texts))
    assert kept.columns == frame(spark, texts).columns
    assert [r[0] for r in rows(kept, "doc_id")] == sorted([0, 2, 4, 5, *range(55, 75)], key=lambda i: repr((i,)))


def test_near_copies_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SIGNATURES", 8)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 3000)
    pick = random.Random(9)
    texts = ["", None, "One two", "one TWO", "one", *made_up(20, 4)]
    for size in (40, 6, 3):
        base = [f"w{pick.randrange(10**6)}" for _ in range(150)]
        for _ in range(size):
            words = list(base)
            for _ in range(pick.randint(0, 9)):
                words[pick.randrange(150)] = f"v{pick.randrange(10**6)}"
            texts.append(" ".join(words))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = near_dedup.near_copies(frame(spark, texts), words=3, percent=85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in found] == [(len(s), r, r == i) for i, (s, r) in enumerate(zip(sets, root))]


def test_texts_that_share_a_doc_id_are_judged_alone(spark):
    long = made_up(9, 12)
    near = [f"{t} {' '.join(made_up(1, i))[:5]}" for i, t in enumerate(x * 9 for x in long)]
    same, other, close = long[0] * 9, long[1] * 9, near[1]
    # made-up rows: doc_id 2 stands for a copy of 1 and for a text of its own, rows of 3 are repeated
    docs = spark.createDataFrame([(1, same), (2, same), (2, other), (3, long[2]), (3, long[2]), (3, "x y"), (None, "n"), (None, "n")], "doc_id bigint, text string")
    expected = rows(spark.createDataFrame([(1, same), (2, other), (3, long[2]), (3, "x y"), (None, "n")], docs.schema), "doc_id", "text")
    assert rows(exact_dedup.drop_copies(docs), "doc_id", "text") == expected
    assert rows(near_dedup.drop_near_copies(docs), "doc_id", "text") == expected
    more = docs.unionByName(spark.createDataFrame([(4, close)], docs.schema))  # one of two near copies stays
    left = rows(near_dedup.drop_near_copies(more), "doc_id", "text")
    assert len(left) == len(expected) and len({(2, other), (4, close)} & set(left)) == 1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(3, 3), (90, 80), (80, 90)], "a bigint, b bigint")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(10, 61), 10), 80: 80, 90: 80}


def test_rules_learn_quality(spark):
    good = made_up(150)
    bad = [" | ".join(t.split()) for t in made_up(150, 8)]
    labelled = spark.createDataFrame([(t, i % 2) for pair in zip(bad, good) for i, t in enumerate(pair)] + [("x", None)], "text string, label int")
    model = rule_ensemble.fit_rules(labelled)
    held = frame(spark, made_up(30, 21) + [" | ".join(t.split()) for t in made_up(30, 22)] + ODD)
    scores = {r.doc_id: r.score for r in rule_ensemble.score_quality(held, model).collect()}
    assert sum((scores[i] >= 0.5) == (i < 30) for i in range(60)) >= 55
    assert all(0 <= s <= 1 for s in scores.values())
    kept = rule_ensemble.keep_good(held, model)
    assert kept.columns == held.columns and kept.count() == sum(s >= 0.5 for s in scores.values())


def test_lexicon_finds_disguised_words_and_spares_exceptions(spark):
    # made-up insults: "grumblat" always offends, except in the name "mount grumblat"
    pick = random.Random(2)
    clean = [t + " mount grumblat stands" * (i % 4 == 0) for i, t in enumerate(made_up(200, 5))]
    toxic = [f"{t} {pick.choice(WORDS)} grumblat {pick.choice(WORDS)}" for t in made_up(200, 6)]
    labelled = spark.createDataFrame([(t, 0) for t in clean] + [(t, 1) for t in toxic], "text string, label int")
    assert toxicity.fold("Ｇrumbl4t, gruмblаt!") == " grumblat grumblat "
    lexicon = toxicity.Lexicon({" grumblat ": 5.0}, (" mount grumblat ",))
    held = frame(spark, ["you grumblat", "you GRUMBL4T!", "on mount grumblat", *ODD])
    scores = [r.score for r in toxicity.score_toxicity(held, lexicon).orderBy("doc_id").collect()]
    assert min(scores[:2]) > 0.5 > max(scores[2:])
    # made-up disguises: first, last and neighbouring letters, behind marks, and an exception in disguise
    spelled = ["gru3bl47", "grumbla7", "you grumb1a7!", '("1nkb|47")', "grumb|@7!!", "on m0unt grumbla7", "grumbling 747 at 10 $5!", "z" * 200_000]
    lexicon = toxicity.Lexicon({" grumblat ": 5.0, " grumbiat ": 5.0, " inkblat ": 5.0}, (" mount grumblat ",))
    scores = [r.score > 0.5 for r in toxicity.score_toxicity(frame(spark, spelled), lexicon).orderBy("doc_id").collect()]
    assert scores == [False, True, True, True, True, False, False, False]
    learned = toxicity.fit_lexicon(labelled.where("text not like '%mount%'"))
    assert any(entry.startswith(" grum") for entry in learned.weights)
    assert toxicity.keep_civil(held, learned).columns == held.columns
    assert toxicity.fit_lexicon(labelled.where("label = 0")).weights == {}


def test_empty_tables(spark):
    none = frame(spark, ["x"]).where("false")
    ranks = distinct_word_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    results = [
        packing.pack(none, tokenizer_file("word_bpe_49k.json"), 1), exact_dedup.copy_groups(none), exact_dedup.drop_copies(none),
        near_dedup.near_copies(none), near_dedup.drop_near_copies(none), distinct_word_bpe.encode(none, ranks, SPLIT_PATTERN),
        chat_format.conversation_digests(none.selectExpr("doc_id as conv_id", "1 as turn", "'user' as role", "text")),
        va_file.top_k(none.selectExpr("doc_id as vec_id", "array(1.0D) as embedding"), F.lit(True)),
        rule_ensemble.score_quality(none, rule_ensemble.fit_rules(none.selectExpr("text", "1 as label"))),
        toxicity.score_toxicity(none, toxicity.Lexicon({})),
    ]
    assert [r.count() for r in results] == [0] * len(results)
