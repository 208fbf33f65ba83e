import random
import re

from wayfarer.llm import quality_rules

ENGLISH = "the of and to a in is that it was for on are as with by this be from at or an not have"
RUSSIAN = "и в не на я что он с как это по но они к у же вы за бы от меня ещё нет о из ему"


def measured(text):
    """The measures by plain counting."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(len(re.findall(r"[#*$%&|<>]", w)) for w in words),
            len(lines) - len(set(lines)), len(again))


def test_measures_equal_plain_counting(documents):
    rng = random.Random(3)
    texts = ["", " \n\t", "a b c a b c", "x\x0by\x0cz\r\nx", "é ü ß 漢字 #1 <b>", "same line\nsame line\n \n \nother", "a a a a"]
    texts += ["".join(rng.choices("ab \n#é", k=rng.randrange(80))) for _ in range(200)]
    docs = documents(list(enumerate(texts)) + [(None, None), (0, "")])
    for row in docs.select("text", quality_rules.quality(docs, {}).alias("q")).collect():
        assert tuple(row.q[name] for name in quality_rules.MEASURES) == measured(row.text or "")
        assert row.q.base_failed and not row.q.kept


def test_running_text_stays_and_tables_go(documents):
    rng = random.Random(4)
    common, rare = ENGLISH.split(), "river stone garden window market silver candle bridge".split()
    prose = lambda: " ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(300))
    good, table = [(i, prose()) for i in range(50)], " | ".join(rng.choices(rare, k=20)[i % 20].upper() + str(i) for i in range(200))
    docs = documents(good + [(99, table)])
    kept = {r.doc_id: r.q.kept for r in docs.select("doc_id", quality_rules.quality(docs, quality_rules.language_references(docs)).alias("q")).collect()}
    assert kept.pop(99) is False and all(kept.values())
    assert quality_rules.language_references(docs.limit(0)) == {}


def test_running_text_of_any_language_stays(spark):
    rng = random.Random(5)
    rare = {"en": "river stone garden window market silver".split(), "ru": "река камень сад окно рынок серебро".split()}
    common = {"en": ENGLISH.split(), "ru": RUSSIAN.split()}
    prose = lambda lang: " ".join(rng.choice(common[lang] if rng.random() < 0.5 else rare[lang]) for _ in range(300))
    rows = [(i, prose(lang), lang) for i, lang in enumerate(["en", "ru"] * 40)]
    # Few texts of a language, a text of unknown language, and one with the wrong language.
    rows += [(100, prose("ru"), "bg"), (101, prose("ru"), None), (102, prose("ru"), "en"), (103, "| # 17 " * 5 + " ".join(f"X{i} |" for i in range(200)), "ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    references = quality_rules.language_references(docs)
    assert set(references) == {"en", "ru"}
    kept = {r.doc_id: r.q.kept for r in docs.select("doc_id", quality_rules.quality(docs, references).alias("q")).collect()}
    assert kept.pop(103) is False and all(kept.values())
