"""Part-of-speech taggers: one that learns from a lexicon, and a rule-based one as
a Column expression.

Words are the lower-case letter-only words of cleaned text, and tags those of the
Penn Treebank set.  :class:`LexiconTagger` looks words up and weighs the tags that
are possible by the words beside them.  The rules need no lexicon: a short list of
closed-class words is tagged by lookup and every other word by its suffix.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Penn Treebank tag set (letters only), alphabetical.
PENN_TAGS = ["CC", "CD", "DT", "EX", "FW", "IN", "JJ", "JJR", "JJS", "LS", "MD", "NN", "NNP",
             "NNPS", "NNS", "PDT", "POS", "PRP", "PRP$", "RB", "RBR", "RBS", "RP", "SYM", "TO",
             "UH", "VB", "VBD", "VBG", "VBN", "VBP", "VBZ", "WDT", "WP", "WP$", "WRB"]

# Closed-class words and their usual tag.
CLOSED_CLASS = {
    "CC": ["and", "but", "or", "nor", "yet", "so"],
    "DT": ["a", "an", "the", "this", "that", "these", "those", "each", "every", "no", "some", "any"],
    "EX": ["there"],
    "IN": ["of", "in", "on", "at", "by", "for", "with", "from", "into", "over", "under", "about",
           "after", "before", "between", "through", "during", "without", "within", "upon", "if",
           "because", "while", "although", "since", "than", "as"],
    "MD": ["can", "could", "may", "might", "must", "shall", "should", "will", "would"],
    "PRP": ["i", "you", "he", "she", "it", "we", "they", "me", "him", "her", "us", "them"],
    "PRP$": ["my", "your", "his", "its", "our", "their"],
    "RB": ["not", "very", "never", "always", "often", "here", "now", "then", "too", "also"],
    "TO": ["to"],
    "UH": ["oh", "ah", "alas", "yes"],
    "VBD": ["was", "were", "had", "did", "said"],
    "VBP": ["are", "have", "do", "am"],
    "VBZ": ["is", "has", "does"],
    "VB": ["be"],
    "VBN": ["been", "done", "made"],
    "WDT": ["which", "whatever"],
    "WP": ["who", "whom", "what"],
    "WP$": ["whose"],
    "WRB": ["when", "where", "why", "how"],
}

# Suffix rules, tried in order after the closed-class lookup.
SUFFIX_RULES = [
    ("RB", ["ly"]),
    ("VBG", ["ing"]),
    ("VBD", ["ed"]),
    ("JJS", ["est"]),
    ("JJ", ["ous", "ful", "ive", "able", "ible", "al", "ic", "less", "ish", "ary"]),
    ("NN", ["tion", "sion", "ment", "ness", "ity", "ism", "ist", "ance", "ence", "ship", "hood"]),
    ("VB", ["ize", "ise", "ify", "ate"]),
    ("NNS", ["s"]),
]
_NOT_PLURAL = ["ss", "us", "is"]


def pos_tag(word) -> Column:
    """Penn tag of a lower-case word."""
    w = F.col(word) if isinstance(word, str) else word
    expr = None
    for tag, words in CLOSED_CLASS.items():
        cond = w.isin(words)
        expr = F.when(cond, tag) if expr is None else expr.when(cond, tag)
    for tag, suffixes in SUFFIX_RULES:
        cond = None
        for s in suffixes:
            c = w.endswith(s) & (F.length(w) > len(s) + 1)
            cond = c if cond is None else (cond | c)
        if tag == "NNS":
            for s in _NOT_PLURAL:
                cond = cond & ~w.endswith(s)
        expr = expr.when(cond, tag)
    return expr.otherwise("NN")


TRUST = 20  # words with an ending that count as much as those with the next shorter one


class LexiconTagger:
    """Tags a text's words, given ``(word, tag)`` entries of a lexicon and, if known,
    how often one tag follows another, ``{(tag, next tag): n}``.

    A word in the lexicon can have the tags listed for it in any spelling by case;
    closed-class words missing there have their usual one.
    Another word can have the tags of the words that share its ending, as likely as
    they are frequent there: longer endings, of up to ``ending`` letters, correct
    what shorter ones say as far as enough words have them.  Of several
    tags the likeliest between its neighbours is taken, from left to right."""

    def __init__(self, entries, follows: dict | None = None, ending: int = 4):
        self.ending, self.follows = ending, follows or {}
        self.known: dict[str, dict] = defaultdict(Counter)
        self.endings: dict[str, dict] = defaultdict(Counter)
        for word, tag in sorted(entries):
            self.known[word.lower()][tag] += 1
            if word == word.lower():  # names say little about other words
                for size in range(min(ending, len(word)) + 1):
                    self.endings[word[len(word) - size:]][tag] += 1
        for tag, words in CLOSED_CLASS.items():
            for word in words:
                if word not in self.known:
                    self.known[word][tag] += 1
        self.before, self.after = Counter(), Counter()
        for (tag, following), n in self.follows.items():
            self.before[tag] += n
            self.after[following] += n

    def possible(self, word: str) -> dict:
        """Tags that the word can have, with their weights."""
        if word in self.known:
            return self.known[word]
        likely = dict(self.endings[""]) or {"NN": 1}
        for size in range(1, min(self.ending, len(word)) + 1):
            if (found := self.endings.get(word[len(word) - size:])) is None:
                break
            total = sum(likely.values())
            likely = {tag: found[tag] + TRUST * n / total for tag, n in likely.items()}
        return likely

    def fits(self, tag: str | None, following: str | None) -> float:
        """How much more often ``following`` comes after ``tag`` than after any."""
        if tag is None or following is None or not self.follows:
            return 1.0
        expected = self.before[tag] * self.after[following] / self.before.total()
        return (self.follows.get((tag, following), 0) + 1) / (expected + 1)

    def __call__(self, words: list[str]) -> list[str]:
        tags: list[str] = []
        options = [self.possible(word) for word in words]
        for i, own in enumerate(options):
            last = tags[-1] if tags else None
            beside = options[i + 1] if i + 1 < len(options) else {}
            coming = next(iter(beside)) if len(beside) == 1 else None
            tags.append(max(own, key=lambda tag: (own[tag] * self.fits(last, tag) * self.fits(tag, coming), tag))
                        if len(own) > 1 else next(iter(own)))
        return tags
