"""Misspelt descriptions against a comparison of all pairs, on made-up texts."""
import random

from shopfloor.plans import spelling


def one_edit(text, other):
    letters = set(other)
    cuts = {text[:i] + text[i + 1:] for i in range(len(text))}
    changed = {text[:i] + c + text[i + 1:] for i in range(len(text)) for c in letters}
    added = {text[:i] + c + text[i:] for i in range(len(text) + 1) for c in letters}
    swapped = {text[:i] + text[i + 1] + text[i] + text[i + 2:] for i in range(len(text) - 1)}
    return text != other and other in cuts | changed | added | swapped


def test_pairs_equal_all_pairs(spark):
    pick = random.Random(4)
    forms = {"".join(pick.choices("abé1🙂", k=pick.randint(0, 5))): pick.choice([1, 2, 9, 10, 20, 300]) for _ in range(250)}
    digits = lambda t: [c for c in t if c == "1"]
    want = {(f, g) for f, n in forms.items() for g, m in forms.items()
            if m >= 10 * n and digits(f) == digits(g) and one_edit(f, g)}
    df = spark.createDataFrame(list(forms.items()), "form string, lines long")
    got = [(r.form, r.better) for r in spelling.misspellings(df).collect()]
    assert len(want) > 100 and sorted(got) == sorted(want)


def test_mistakes_of_mistakes_reach_the_usual_spelling(spark):
    texts = ["RED  MUG"] * 600 + ["Red Mug"] * 500 + ["RED MUGS"] * 100 + ["RED MUGSS"] * 9 + ["RED MGUSS", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "description string")
    got = {r.description: r.merged_description for r in spelling.merge_misspelt_descriptions(df).collect()}
    assert got == {**dict.fromkeys(["RED  MUG", "Red Mug", "RED MUGS", "RED MUGSS"], "RED  MUG"), "RED MGUSS": "RED MGUSS", "": ""}
