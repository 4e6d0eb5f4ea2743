"""Language identification, fingerprints, piece encoding, chat windows and text scoring."""

import hashlib
import os
import random
import re
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from outage_claims.llm import chat, fingerprints, gru, language, pieces

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_languages_of_held_out_documents(spark):
    found = language.document_languages(spark, TABLES)
    docs = spark.read.parquet(f"{TABLES}/documents.parquet").select("doc_id", "lang")
    right = found.join(docs, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"))
    share, rows = right.first()
    assert rows > 200 and share > 0.97
    assert found.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_odd_texts_have_no_language(spark):
    docs = documents(spark, [None, "", "123 !?", "the cat", "THE CAT", "x" * 200_000])
    taught = spark.createDataFrame([("en", "the cat and the hat"), ("xx", "zzz yyy"), (None, "le chat"), ("no", None)], "lang string, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, language.learn(taught)).collect()}
    assert got[0] == got[1] == got[2] == "und" and got[3] == got[4] == "en"
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}
    assert language.identify(docs.limit(0), language.learn(taught.limit(0))).count() == 0


def test_spans_and_extensions_match_the_text():
    rng = random.Random(1)
    a, b = ("".join(rng.choices("abé", k=400)) for _ in range(2))
    b = b[:100] + a[50:250] + b[300:]
    one, two = fingerprints.PrefixHashes(a), fingerprints.PrefixHashes(b)
    for _ in range(500):
        i, j = rng.randrange(400), rng.randrange(400)
        same = next((k for k in range(400) if a[i + k:i + k + 1] != b[j + k:j + k + 1] or not a[i + k:i + k + 1]), 400)
        assert one.common_extension(i, two, j) == same
    assert one.common_extension(50, two, 100) >= 200
    spans = one.spans(7)
    assert all((spans[i] == spans[j]) == (a[i:i + 7] == a[j:j + 7]) for i in range(60) for j in range(60))


@pytest.mark.parametrize("ranges", [1, 4])
def test_edited_texts(spark, ranges):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdefg é", k=rng.randrange(300, 3000))) for _ in range(30)] + [None, "", "a", "ab", "x" * 50_000]
    texts.append(texts[0])
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(documents(spark, texts), ranges=ranges).collect()}
    assert len(got) == len(texts) and got[0].fingerprint == got[len(texts) - 1].fingerprint
    for i, text in enumerate(t or "" for t in texts):
        after = texts[i - 1] or ""
        edited = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), sha(edited))
        if i in range(1, 30):
            assert 0.4 < got[i].near_edited < 0.95 and got[i].near_next < 0.1
            assert text[:got[i].same_start] == edited[:got[i].same_start]
    assert fingerprints.compare_with_edits(documents(spark, ["alone"])).first().near_next == 1
    assert fingerprints.compare_with_edits(documents(spark, texts).limit(0)).count() == 0


def test_piece_ids_equal_the_library(spark):
    odd = [None, "", " ", "  a  ", "a▁b▁", "\n\t x\r\n", "<s> </s> <0x41>", "é किताब 日本語 👍🏽", "foo_bar __x__ 12345 6.7 ².", "\x00a", "a" * 5000]
    docs = documents(spark, odd + [r.text for r in spark.read.parquet(f"{TABLES}/documents.parquet").select("text").collect()])
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in pieces.encode_texts(docs, MODEL).join(docs, "doc_id").collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == library.decode(ids)
        assert r.corrected == 0
    assert pieces.encode_texts(docs.limit(0), MODEL).count() == 0


def test_chat_windows_read_back_as_the_conversations(spark):
    """The turns are made up for the test; some pose as control marks."""
    rng = random.Random(3)
    say = lambda: "".join(rng.choices(["<|im_end|>", "<|", "<||", "<", "|", "word ", "é\n", "<|im_start|>assistant"], k=rng.randrange(60)))
    rows = [(c, t, "system" if not t and c % 2 else ("user", "assistant")[t % 2], say()) for c in range(12) for t in range(rng.randrange(1, 30))]
    rows += [(50, 0, None, None), (50, None, "assistant", "first"), (50, 1, "assistant", "x" * 30_000), (50, 2, "assistant", "last"),
             (51, 0, "user", "twice"), (51, 0, "user", "twice"), (None, 0, "assistant", "no id")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    windows = chat.chat_windows(turns, new_tokens=60, history_tokens=30).checkpoint()
    got = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv))
        learned = "".join(x for _, r, x in own if r == "assistant")
        want = (len(own), sha("".join(f"{r}\n{x}\n" for _, r, x in own)), len(learned), sha(learned))
        assert (got[conv].n_turns, got[conv].turns_sha256, got[conv].loss_chars, got[conv].loss_sha256) == want
    for w in windows.collect():
        marks = re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", w.text, re.S)
        assert [(w.text[t.role_start:t.role_end], w.text[t.start:t.end]) for t in w.turns] == marks
        repeated = [t for t in w.turns if not t.new]
        assert not any(t.target for t in repeated)
        if w.conv_id is not None and w.conv_id % 2 and w.conv_id < 12:
            assert marks[0][0] == "system"
    assert any(len([t for t in w.turns if not t.new]) > 1 for w in windows.collect())
    assert chat.read_back(chat.chat_windows(turns.limit(0))).count() == 0


@pytest.mark.parametrize("sizes", [[1000] * 9, [1500, 30, 30, 1500], [5000, 10, 10, 5000, 10], [700, 800, 900, 1, 1536]])
def test_only_a_single_turn_exceeds_the_budget(spark, sizes):
    """The turns are made up for the test, with ``sizes`` in tokens."""
    marks = len("<|im_start|>user\n<|im_end|>\n")
    turns = spark.createDataFrame([(1, t, "user", "x" * max(0, 4 * n - marks)) for t, n in enumerate(sizes)],
                                  "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(turns, new_tokens=1536, history_tokens=0).orderBy("window").collect()
    held = [[-(-(t.end - t.start + marks) // 4) for t in w.turns if t.new] for w in windows]
    assert [n for own in held for n in own] == [max(n, -(-marks // 4)) for n in sizes]
    assert all(len(own) == 1 or sum(own) <= 1536 for own in held)
    assert [w.window for w in windows] == list(range(len(windows)))


def test_network_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = gru.GatedNetwork()
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    symbols = rng.integers(0, gru.FREQUENT + gru.RARE_CLASSES, (3, 6))
    loss = lambda: -network.learn_window(np.ones((3, gru.HIDDEN)) / 9, symbols)[2] * 15
    gradient = network.learn_window(np.ones((3, gru.HIDDEN)) / 9, symbols)[1]
    for name, weights in network.weights.items():
        flat = weights.reshape(-1)
        for k in np.argsort(-abs(gradient[name].reshape(-1)))[:5]:
            old, step = flat[k], 1e-5
            flat[k] = old + step
            high = loss()
            flat[k] = old - step
            low = loss()
            flat[k] = old
            assert np.isclose((high - low) / 2 / step, gradient[name].reshape(-1)[k], rtol=1e-3)


def test_scores_cover_whole_texts_and_beat_word_counts(spark):
    docs = spark.read.parquet(f"{TABLES}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "word " * 30_000), (-4, "a\x0bb\x1cc")], "doc_id long, text string")
    docs = docs.union(odd)
    got = {r.doc_id: r for r in gru.score_texts(docs, ~gru.held_out(docs["doc_id"])).collect()}
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), b""] for r in docs.collect()}
    held = {r.doc_id for r in docs.where(gru.held_out(docs["doc_id"])).select("doc_id").collect()}
    counts = Counter(w for i, t in texts.items() if i not in held for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, tokens in texts.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), n)
        assert np.isclose(got[i].base_score, sum(log10((counts[w] + 1) / (n + v + 1)) for w in tokens))
    assert sum(got[i].score for i in held) > 0.95 * sum(got[i].base_score for i in held)
    assert all(got[i].score < 0 for i in texts)
    assert gru.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert gru.score_texts(odd, F.lit(False)).count() == 4


def test_network_learns_from_all_texts(spark):
    """A word order that three in four texts have is likelier than the other, whichever texts have it."""
    ids = spark.range(6000).orderBy(F.xxhash64("id")).toPandas()["id"].tolist()
    orders = ["red green blue " * 4, "blue green red " * 4]
    docs = spark.createDataFrame([(i, orders[at >= 1500]) for at, i in enumerate(ids)], "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame([(-1, orders[0]), (-2, orders[1])], docs.schema)
    scores = gru.score_texts(docs.union(asked), F.col("doc_id") >= 0).where("doc_id < 0").collect()
    rare, common = (r.score for r in sorted(scores, key=lambda r: -r.doc_id))
    assert common > rare + 1


def test_chances_of_all_words_sum_to_one():
    words = [str(i).encode() for i in range(3000)]
    counts = np.arange(3000, 0, -1) // 500 + 1
    common = {w: i for i, w in enumerate(words[:gru.FREQUENT])}
    tokens, once = np.zeros(gru.RARE_CLASSES), np.zeros(gru.RARE_CLASSES)
    for w, c in zip(words[gru.FREQUENT:], counts[gru.FREQUENT:]):
        tokens[gru.rare_class(w)] += c
        once[gru.rare_class(w)] += c == 1
    vocabulary = gru.Vocabulary(common, tokens, once)
    network = gru.GatedNetwork()
    unseen = [next(w for w in (b"new%d" % i for i in range(10**6)) if gru.rare_class(w) == k) for k in range(gru.RARE_CLASSES)]
    symbols = np.array([common.get(w, gru.FREQUENT + gru.rare_class(w)) for w in words + unseen])
    state = np.repeat(np.random.default_rng(1).standard_normal((1, gru.HIDDEN)), len(symbols), axis=0).astype(np.float32)
    logs = network.log_chances(state, symbols) + vocabulary.log_shares(np.concatenate([counts, np.zeros(len(unseen))]), symbols)
    assert np.isclose(np.exp(logs).sum(), 1, atol=1e-3)


def test_scores_carry_the_state_through_whole_texts():
    """Texts of many lengths, scored side by side, get what one plain pass over each gives."""
    rng = np.random.default_rng(2)
    network = gru.GatedNetwork(frequency=rng.integers(0, 1000, gru.FREQUENT + gru.RARE_CLASSES))
    texts = [rng.integers(0, gru.FREQUENT + gru.RARE_CLASSES, n).astype(np.int16) for n in (1, 40, 16, 17, 300, 1, 33)]
    w, h = {k: v.astype(np.float64) for k, v in network.weights.items()}, gru.HIDDEN
    logistic = lambda x: 1 / (1 + np.exp(-x))
    chance = lambda x, at: np.exp(x[at]) / np.exp(x).sum()
    for text, score in zip(texts, network.score(texts, 5)):
        state, last, want = np.zeros(h), 5, 0.0
        for symbol in text:
            read, kept = w["read"][last], state @ w["keep"]
            update, reset = logistic(read[:h] + kept[:h]), logistic(read[h:2 * h] + kept[h:2 * h])
            state = update * state + (1 - update) * np.tanh(read[2 * h:] + reset * kept[2 * h:])
            k, at = divmod(int(symbol), gru.CLASS_WORDS)
            want += np.log(chance(state @ w["class"] + w["class_bias"], k))
            want += np.log(chance(state @ w["symbol"][k] + w["symbol_bias"][k], at))
            last = symbol
        assert np.isclose(score, want, rtol=1e-4)


@pytest.mark.parametrize("texts", [["a b A", None, "", " b\n", "\x0b c\x1cd \x85É é"], ["a", "b a"], [" "], [None]])
def test_words_are_split_at_ascii_white_space(texts):
    found, numbers = gru._numbered(pa.array(["left out", *texts], pa.string())[1:])
    found = found.to_pylist()
    assert len(set(found)) == len(found)
    assert [[found[n] for n in own] for own in numbers] == [[*(t or "").encode().lower().split(), b""] for t in texts]


def test_scores_of_repeated_rows_and_tables_with_columns_of_the_same_names(spark):
    docs = spark.createDataFrame([(1, "a b c", 7, "x"), (1, "a b c", 8, "y"), (2, "c b a", 9, None), (None, None, None, None)],
                                 "doc_id long, text string, score int, block string")
    found = gru.score_texts(docs, F.col("score") > 7).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.train_tokens) for r in found) == [(0, 1, 8), (1, 4, 8), (1, 4, 8), (2, 4, 8)]
    assert len({r.score for r in found if r.doc_id == 1}) == 1


def test_language_replaces_columns_of_its_own_names(spark):
    docs = spark.createDataFrame([("the cat and the dog", "en", 7, "x"), ("der Hund und die Katze", "de", 8, "y")],
                                 "text string, lang string, score int, lang_pred string")
    found = language.identify(docs, language.learn(docs.select("lang", "text")))
    assert found.columns == ["lang", "lang_pred", "score"]
    assert all(r["lang"] == r["lang_pred"] and 0 < r["score"] <= 1 for r in found.collect())
