import random

from cellarml.llm.line_dedup import LONG_WORDS, UNITED_WORDS, Lines, halves, likely_near, marks_of, remove_repeated_lines, united, variants, within_edits, within_one_edit
from cellarml.llm.words import Words, letters_and_digits


def near(a, b):
    """One word added, left out or changed, by trying all of them."""
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(short, long)) <= 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_one_edit():
    random.seed(1)
    for _ in range(300):
        a, b = ([random.choice("xyz") for _ in range(random.randint(0, 4))] for _ in range(2))
        assert within_one_edit([{"a": " ".join(a), "b": " ".join(b)}]) == [(near(a, b),)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(left + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_several_edits():
    random.seed(3)
    for _ in range(500):
        a, b = ([random.choice("xyz") for _ in range(random.randint(0, 9))] for _ in range(2))
        words = Words([" ".join(a), " ".join(b)], letters_and_digits())
        assert [within_edits(words, 0, 1, most) for most in range(6)] == [distance(a, b) <= most for most in range(6)]


def test_long_lines_may_differ_in_more_words(spark):
    random.seed(4)
    docs, lines = [], []
    for _ in range(60):
        n = random.choice([38, 39, 40, 41, 60, 100])
        first = [f"w{random.randrange(5000)}" for _ in range(n)]
        for _ in range(6):
            line = list(first)
            for _ in range(random.randint(0, n // 20 + 2)):
                i = random.randrange(len(line))
                line[i : i + random.randint(0, 1)] = random.choice([[], ["x"], ["y"]])
            lines.append(line)
    # One beginning that more lines share than are compared at once.
    lines += [[*"abcdefghijklmnopqrstuvw", *(f"v{random.randrange(900)}" for _ in range(18))] for _ in range(300)]
    random.shuffle(lines)
    docs = [(i, " ".join(line)) for i, line in enumerate(lines)]
    most = lambda a, b: max(1, min(len(a), len(b)) // 20)
    alike = lambda a, b: abs(len(a) - len(b)) <= most(a, b) and len(set(a) - set(b)) <= most(a, b) and distance(a, b) <= most(a, b)
    left = {i for i, line in enumerate(lines) if not any(alike(line, e) for e in lines[:i])}
    got = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).where("text != ''").collect()
    assert {r.doc_id for r in got} == left


def test_long_lines_of_few_words(spark):
    random.seed(10)
    lines = [[*"abcdefghijklmnopqrstuvw", *(random.choice("xyz") for _ in range(18))] for _ in range(300)]
    left = {i for i, line in enumerate(lines) if not any(distance(line, e) <= 2 for e in lines[:i])}
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id for r in remove_repeated_lines(docs).where("text != ''").collect()} == left


def expected(docs):
    places = sorted((d, n, line.lower().replace(".", "").split()) for d, t in docs for n, line in enumerate(t.split("\n")))
    gone = {
        (d, n) for i, (d, n, line) in enumerate(places)
        if line and any(line == e and (len(line) >= 5 or d != o) or min(len(line), len(e)) >= 5 and near(line, e) for o, _, e in places[:i])
    }
    return {d: "\n".join(line for n, line in enumerate(t.split("\n")) if (d, n) not in gone) for d, t in docs}


def test_lines_match_brute_force(spark):
    random.seed(2)
    base = [[random.choice("abcdefgh") * 2 for _ in range(random.choice([3, 5, 9, 10, 11, 12]))] for _ in range(25)]
    docs = []
    for d in range(80):
        lines = []
        for _ in range(random.randint(1, 4)):
            line = list(random.choice(base))
            for _ in range(random.choice([0, 1, 1, 2])):
                i = random.randrange(len(line))
                line[i : i + random.randint(0, 1)] = random.choice([[], ["x"], ["y"]])
            lines.append(" ".join(line) + random.choice(["", "."]))
        docs.append((d, "\n".join(lines)))
    got = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == expected(docs)


def test_odd_rows(spark):
    line = "one two three four five six"
    rows = [(None, line, 1), (2, line, 2), (2, line, 3), (3, None, 4), (4, "", 5), (5, "short one\nshort one", 6), (6, f"{line}\n{line}\nnew", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _gone int")
    got = {r._gone: (r.text, r.removed_lines) for r in remove_repeated_lines(docs).collect()}
    assert got == {1: (line, 0), 2: ("", 1), 3: ("", 1), 4: (None, 0), 5: ("", 0), 6: ("short one\nshort one", 0), 7: ("new", 2)}
    assert remove_repeated_lines(docs.limit(0)).columns == ["doc_id", "text", "_gone", "removed_lines"]


def test_short_lines_of_earlier_documents_go(spark, texts):
    docs = texts(["Home page\n\nfirst\nfirst", "home page.\n\nsecond\n---", "one two three four five\nthird\n---", "one two 3 four five\nHome page"])
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got == {0: "Home page\n\nfirst\nfirst", 1: "\nsecond\n---", 2: "one two three four five\nthird\n---", 3: ""}


def test_repeated_rows_keep_the_same_lines(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")] * 2, "doc_id long, text string")
    assert [r.text for r in remove_repeated_lines(docs).collect()] == ["a b c d e f"] * 2


def test_halves_are_emitted_once():
    lines = Lines(["a b c d e f g", "a b c d e f g h"])
    line, key = halves(lines)
    assert len(set(zip(line.tolist(), key.tolist(), strict=True))) == len(line) == 6
    assert set(key[line == 0]) & set(key[line == 1])


def test_copies_that_share_several_keys_are_compared_once(spark):
    groups = [(91, 9, [2, 1]), (92, 9, [1, 2, 3]), (93, 9, [4, 5]), (94, UNITED_WORDS + 1, [1, 2])]
    got = united(spark.createDataFrame(groups, "bucket long, size long, nodes array<long>"))
    assert sorted(map(tuple, got.collect())) == [(1, 1), (1, 2), (1, 3), (4, 4), (4, 5), (94, 1), (94, 2)]


def test_same_words_in_another_order_are_not_compared():
    words = [f"word{i}" for i in range(60)]
    near = ["other", *words[1:]]
    lines = Words([" ".join(line) for line in (words, near, words[::-1], words[::2] + words[1::2])], letters_and_digits())
    group = [{"node": i, "words": 60, "marks": marks.tobytes()} for i, marks in enumerate(marks_of(lines))]
    assert likely_near([group, group[1:]]) == [([0, 1],), ([],)]


def test_lines_are_found_wherever_they_stand(spark, texts):
    words = [[f"w{i}x{j}" for j in range(5 + i % 50)] for i in range(200)]
    docs = texts(["\n\n".join(" ".join(line) for line in words), "\n".join(["new", *(" ".join(["other", *line[1:]]) for line in words[::-1]), ""])])
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(docs).collect()}
    assert got[0][1] == 0 and got[1] == ("new\n", 200)


def test_variants_of_many_lines():
    lines = ["a b b c d", "a b c d", "a b x c d", None, "a " * (LONG_WORDS + 1), "v w x y z"]
    line, key, _ = variants(lines)
    of = [set(key[line == i].tolist()) for i in range(len(lines))]
    assert of[0] & of[1] and of[0] & of[2] and of[1] & of[2]
    assert not of[4] and not any(of[5] & other for other in of[:5])
    # A line of five words has five gaps, itself and what is left without one word; two neighbours are equal here.
    assert len(of[0]) == (line == 0).sum() == 10
