"""Operators on single texts, against the library they must equal, brute force or exact places."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from verlake.llm import batches, language, personal, pieces, secrets, toxicity

# Made-up texts for the tests: empty, odd spaces, marks, control and rare characters, long runs.
ODD = ["", " ", "  a", "a  b ", "▁x ▁y", "a\nb\tc", "\x00a", "日本語 テスト", "😀𠀀", "a" * 3000, " " * 50, "don't stop", "été Straße"]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Pieces(pieces.model_path())


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_pieces_equal_the_library(vocabulary):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    random.seed(3)
    texts = ODD + ["".join(random.choices([*" ▁abcdeinot.0é日", "the", "  "], k=random.randint(1, 40))) for _ in range(3000)]
    ids, decoded, n = vocabulary.round_trip(pa.array(texts))
    for text, own, back, size in zip(texts, ids.to_pylist(), decoded.to_pylist(), n, strict=True):
        want = library.encode(text)
        assert (own, back, size) == (",".join(map(str, want)), library.decode(want), len(want))


def test_encoding_ignores_other_columns_and_keeps_every_row(spark, vocabulary):
    docs = spark.createDataFrame([(1, None, "x"), (2, "a b", "y"), (2, "a b", None)], "doc_id long, text string, ids string")
    got = pieces.encode_documents(docs, vocabulary)
    assert got.columns == ["doc_id", "ids", "decoded"] and sorted(r["decoded"] for r in got.collect()) == ["", "a b", "a b"]
    assert pieces.digest_documents(docs.where("false"), vocabulary).count() == 0


def test_forward_pass_sums_all_segmentations(vocabulary):
    words, weight = ["the", "tion", "été", "qx"], 1 / 50
    lattice = language.Lattice(words, vocabulary)
    got = np.exp(lattice.ways(np.where(lattice.piece == len(vocabulary.text), language.OTHER, weight))[lattice.last])
    for word, total in zip(words, got, strict=True):
        text, want = "▁" + word, 0.0
        for cut in itertools.product([0, 1], repeat=len(text) - 1):
            parts, start = [], 0
            for k, c in enumerate([*cut, 1], 1):
                if c:
                    parts.append(text[start:k])
                    start = k
            # Every single letter also has the small weight of letters outside the vocabulary.
            want += np.prod([(weight if p in vocabulary.ids else 0) + (language.OTHER if len(p) == 1 else 0) for p in parts])
        assert total == pytest.approx(want)


def test_passes_over_long_words_agree(vocabulary):
    # One made-up run without spaces of 3,000 letters, far beyond what products of probabilities can hold.
    random.seed(2)
    word = "".join(random.choices(["garden", "maison", "x", "th", "日"], k=900))
    lattice = language.Lattice(["a", word], vocabulary)
    weight = np.random.default_rng(1).random((len(vocabulary.text) + 1, 2)) * 1e-4
    arc = weight[lattice.piece]
    log, found = np.log(weight), [np.zeros(2)]
    text = language.SPACE + word
    pieces_at = {k: [] for k in range(len(text) + 1)}
    for end, (i, n) in vocabulary.automaton.iter(text):
        pieces_at[end + 1].append((i, n))
    for end in range(1, len(text) + 1):
        ways = [found[end - n] + log[i] for i, n in pieces_at[end]] + [found[end - 1] + log[-1]]
        found.append(np.logaddexp.reduce(ways))
    ahead, back = lattice.ways(arc), lattice.ways(arc, back=True)
    assert ahead[lattice.last[1]] == pytest.approx(found[-1]) and back[lattice.first[1]] == pytest.approx(found[-1])
    middle = slice(lattice.first[1], lattice.last[1] + 1)
    assert ahead[middle] == pytest.approx(np.array(found))


def test_marks_without_letters_are_no_text(vocabulary):
    model = language.LanguageModel(["en"], np.full((len(vocabulary.text) + 1, 1), 1e-5), vocabulary)
    assert model.predict(pa.array(["\u2764\ufe0f 123", "e\u0301", "\u0301 a"]))[0] == ["und", "en", "en"]


def test_lattices_are_cut_to_size():
    words = ["ab" * k for k in range(1, 400)] + ["x" * 70_000, "y"]
    parts = list(language.few_at_a_time(words))
    whole = [""] * len(words)
    for some, of in parts:
        for part, k in zip(some, of, strict=True):
            whole[k] += part
    assert whole == words and max(sum(map(len, some)) for some, _ in parts) <= 60_000 and list(language.few_at_a_time([])) == []


def test_language_is_learned_and_odd_texts_are_undetermined(spark, vocabulary):
    english, french = "the house and the garden with that thing", "la maison et le jardin avec cette chose"
    docs = spark.createDataFrame([(english, "en"), (french, "fr"), (None, "en"), ("loose text", None)], "text string, lang string")
    model = language.fit_languages(docs, vocabulary)
    asked = spark.createDataFrame([(1, "the garden"), (2, "LE JARDIN"), (3, None), (4, "123 !?"), (5, "")], "doc_id long, text string")
    assert rows(language.identify_languages(asked, model), "doc_id", "lang_pred") == {(1, "en"), (2, "fr"), (3, "und"), (4, "und"), (5, "und")}
    assert rows(language.keep_identified(asked, model), "doc_id") == {(1,), (2,)}
    nothing = language.fit_languages(docs.where("false"), vocabulary)
    assert rows(language.identify_languages(asked, nothing), "lang_pred") == {("und",)}


def test_language_is_learned_from_the_end_of_long_runs(spark, vocabulary):
    # Made-up runs without spaces that differ after their first 40 letters only.
    docs = spark.createDataFrame([("x" * 40 + "garden" * 9, "en"), ("x" * 40 + "jardin" * 9, "fr")], "text string, lang string")
    model = language.fit_languages(docs, vocabulary)
    assert model.predict(pa.array(["garden", "jardin"]))[0] == ["en", "fr"]


def test_segments_are_the_maximal_ones():
    """Against the definition: repeatedly take the best-scoring stretch, then go on to its left and right."""
    random.seed(5)

    def best(scores, start):
        if not scores or max(scores) <= 0:
            return []
        spans = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        top = max(s for s, *_ in spans)
        _, _, a, b = max(x for x in spans if x[0] > top - 1e-9)
        return [*best(scores[:a], start), (start + a, start + b - 1), *best(scores[b:], start + b)]

    for _ in range(300):
        # Scores without ties between different stretches.
        scores = [random.choice([-0.5, -0.5, random.uniform(0.1, 2)]) for _ in range(12)]
        places = [k for k, s in enumerate(scores) if s > 0]
        got = toxicity.segments(places, [scores[k] for k in places], 0.5)
        assert [(a, b) for _, a, b in got] == best(scores, 0)


def test_toxicity_is_learned_from_labels(spark):
    random.seed(7)
    word = lambda: "".join(random.choices("abcdefgh", k=3))
    # Made-up training rows: an invented insult marks the toxic ones.
    data = [(" ".join([*(word() for _ in range(40)), *(["zorgblat"] * (k % 5 == 0)), *(word() for _ in range(9))]), int(k % 5 == 0)) for k in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame([*data, (None, 0), ("", None)], "text string, toxic int"))
    asked = spark.createDataFrame([(1, "abc you Zorgblat! def"), (2, "abc def gha"), (3, None), (4, "")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(asked, model).collect()}
    assert score[1] >= 0.7 > 0.3 > max(score[2], score[3], score[4])
    untrained = toxicity.fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.score_toxicity(asked, untrained).count() == 4


def test_only_copies_are_merged_for_training(spark):
    random.seed(8)
    # Made-up texts of 25 out of 100 words.
    texts = [" ".join(random.sample([f"w{k}" for k in range(100)], 25)) for _ in range(100)]
    assert toxicity.without_copies(spark.createDataFrame([(t, 0) for t in texts * 2], "text string, toxic int")).count() == 100


def test_secret_spans(vocabulary):
    cost = secrets.GuessCost(secrets.common_words(vocabulary))
    assert cost("password") < cost("password1987") < cost("x9$kQz!7pL") and cost("aaaaaaaa") < 5 and cost("qwertyuiop") < 5
    # Credentials made up for the test.
    text = 'Token = "abc123xyz" and api-key is x9$kQz!7pLw2 but password is required; AKIA' + "B" * 16 + " " + "0f" * 12
    plain, more = secrets.find_secrets(text, cost)
    assert [(k, text[a:b]) for k, a, b in plain] == [("assign", 'Token = "abc123xyz'), ("access", "AKIA" + "B" * 16), ("hex", "0f" * 12)]
    assert [text[a:b] for _, a, b in more] == ["x9$kQz!7pLw2"]
    assert secrets.find_secrets("token=abc", cost) == ([], [])


def test_secret_spans_reach_the_end_of_the_value(vocabulary):
    cost = secrets.GuessCost(secrets.common_words(vocabulary))
    random.seed(9)
    # Credentials made up for the test.
    long = "".join(random.choices("abcXYZ0189+/", k=1000))
    for before, value, after in [("password=", "Summer2024!xK#9", " x"), ("pwd=", long, "\n"), ("auth_key: ", long, ""), ("the token is ", long, " x"), ('secret="', "ab'c<9>$kQz!7", '" x')]:
        _, more = secrets.find_secrets(before + value + after, cost)
        assert more == [("guess", len(before), len(before + value))]
    assert secrets.find_secrets("pwd=" + "z" * 100_000, cost) == ([], [])
    assert secrets.find_secrets("token-" * 20_000, cost) == ([], [])


def test_credential_words_within_longer_names(vocabulary):
    cost = secrets.GuessCost(secrets.common_words(vocabulary))
    # Credentials made up for the test.
    value = "wJq7/K9bPxRfi+CYz3mQ8vTn2LdEa5sGh1Uo4XyB"
    for name in ("AWS_SECRET_ACCESS_KEY=", "my.token.value = ", '"db-password-2": "', "clientSecretValue: ", "x-api key="):
        _, more = secrets.find_secrets(name + value, cost)
        assert more == [("guess", len(name), len(name + value))]
    assert secrets.find_secrets("DB_PASSWORD=p@ssW0rd!x9", cost)[1] == [("guess", 12, 23)]
    assert secrets.find_secrets("url=x?SECRET_KEY=" + value, cost)[1] == [("guess", 17, 57)]
    assert secrets.find_secrets("TOKEN_TYPE=bearer compass=x9$kQz!7pLw2", cost) == ([], [])


def test_personal_spans_map_back_to_the_source():
    # Personal data made up for the test.
    text = "é ann@site.org, 10.0.0.1, 256.1.1.1, +1 (555) 123-4567, 4111 1111 1111 1111, 4111 1111 1111 1112"
    plain, more = personal.find_personal_data(text)
    assert more == [] and [(k, text[a:b]) for k, a, b in plain] == [("email", "ann@site.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567")]
    hidden = {"write joe (at) mail dot example dot com now": "joe (at) mail dot example dot com", "ｊｏｅ＠site.org": "ｊｏｅ＠site.org", "call plus four four two zero seven nine four six zero nine": "plus four four two zero seven nine four six zero nine"}
    for text, want in hidden.items():
        plain, more = personal.find_personal_data(text)
        assert [text[a:b] for _, a, b in more] == [want]
    assert personal.find_personal_data("see you at home, dot the i") == ([], [])
    assert personal.find_personal_data("7" * 100_000 + "a" * 100_000 + "@") == ([], [])


def test_scanners_take_odd_tables(spark, vocabulary):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (2, "", 2), (None, "mail a@b.org", 3)], "doc_id long, text string, spans int")
    assert rows(personal.scan_personal_data(docs), "doc_id", "n_email", "spans") == {(1, 0, ""), (2, 0, ""), (None, 1, "email:5:12")}
    assert secrets.scan_secrets(docs.where("false"), vocabulary).count() == 0


def test_a_slice_without_words_can_come_first():
    # Tables of powers are kept by worker; the first text a worker sees may be empty.
    assert len(batches._powers(np.uint64(3), 0, {})) == 0
