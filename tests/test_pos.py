import statistics

from aurochs.functions.postag import PENN_TAGS
from aurochs.operators import pos as ops
from aurochs.plans import pos as plans


def test_tags_and_classes_small(spark):
    files = spark.createDataFrame([("stories/A_TALE_1", "The quickly running dogs walked to a famous nation"),
                                   ("stories/EMPTY_2", ""), ("speeches/x/x_1.txt", "ignored")],
                                  "path string, content string")
    st = ops.cleaned_stories(files, spark.createDataFrame([("the",), ("a",)], "word string"))
    tags = [(r.word, r.tag) for r in ops.pos_tags(st).orderBy("path", "pos").collect()]
    assert tags == [("quickly", "RB"), ("running", "VBG"), ("dogs", "NNS"), ("walked", "VBD"),
                    ("to", "TO"), ("famous", "JJ"), ("nation", "NN")]
    table = {r.path: r for r in ops.class_table(st).collect()}
    a = table["stories/A_TALE_1"]
    assert a.title == "A Tale 1" and a.NN == ["nation", "dogs"] and a.VB == ["walked", "running"]
    rates = {r.path: r for r in ops.class_rates(ops.class_table(st)).collect()}
    assert rates["stories/A_TALE_1"].NN == round(1000 * 2 / 7)
    assert rates["stories/EMPTY_2"].NN is None
    by_tag = ops.words_by_tag(st).collect()
    assert all(set(r.tag_words) == set(PENN_TAGS) for r in by_tag)


def test_variation_matches_python(spark, sf001):
    rates = plans.story_pos_rates(spark, sf001).collect()
    cv = {r.pos_class: r.cv for r in plans.pos_rate_variation(spark, sf001).collect()}
    for c in ops.CLASSES:
        vals = [getattr(r, c) for r in rates if getattr(r, c) is not None]
        expected = statistics.pstdev(vals) / statistics.mean(vals)
        assert abs(cv[c] - expected) < 1e-9
    words = plans.story_words_by_tag(spark, sf001).first()
    assert words is not None


def test_callers_tagger(spark):
    files = spark.createDataFrame([("stories/T_1", "alpha beta gamma")], "path string, content string")
    st = ops.cleaned_stories(files, spark.createDataFrame([], "word string"))

    def upper_tagger(words):
        return ["NNP" if w.startswith("a") else "VB" for w in words]

    table = ops.class_table(ops.tag_with(st, upper_tagger)).first()
    assert table.NN == ["alpha"] and table.VB == ["beta", "gamma"]


def test_lexicon_tagger_weighs_neighbours_and_endings(spark):
    # A made-up lexicon in which "light" and "run" have two tags each.
    lexicon = [("the", "DT"), ("dog", "NN"), ("dogs", "NNS"), ("light", "NN"), ("Light", "VB"), ("can", "MD"), ("red", "JJ"),
               ("slowly", "RB"), ("kindly", "RB"), ("badly", "RB"), ("tree", "NN"), ("open", "VB"), ("house", "NN")]
    texts = [["the", "dog", "can", "open", "the", "house"]] * 20 + [["the", "light"], ["dogs", "can", "light", "warmly"], []]
    stories = spark.createDataFrame([(str(i), words) for i, words in enumerate(texts)], "path string, words array<string>")
    tagger = ops.fit_tagger(spark.createDataFrame(lexicon, "word string, tag string"), stories)
    assert tagger.follows[("DT", "NN")] == 40
    assert tagger(["the", "light"]) == ["DT", "NN"] and tagger(["dogs", "can", "light"]) == ["NNS", "MD", "VB"]
    assert tagger(["warmly"]) == ["RB"] and tagger(["they"]) == ["PRP"] and tagger([]) == []


def test_story_words_have_their_lexicon_tag(spark, sf001):
    lexicon = dict(spark.read.parquet(f"{sf001}/pos_lexicon.parquet").collect())
    names = {word.lower() for word in lexicon if word != word.lower()}
    tags = plans.story_pos_tags(spark, sf001).select("word", "tag").distinct().collect()
    known = [r for r in tags if r.word in lexicon and r.word not in names]
    assert len(known) > len(tags) // 2 and all(lexicon[r.word] == r.tag for r in known)
