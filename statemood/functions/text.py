"""Column functions that clean post text before it is featurised.

The cleaning steps run in a fixed order, and the order changes the result:
lower-case, mask links, replace emoticons, mask mentions, strip symbols,
squeeze repeated characters, then split into words. Every step is a built-in
Spark expression, so the whole chain runs inside whole-stage code generation
with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A link: 'http://', 'https://' or ' www.' (with its leading space) and
# everything up to the next ASCII space, newlines included.
URL_PATTERN = r"(?:https?://| www\.)[^ ]*"
URL_PLACEHOLDER = " URL"

# Unicode whitespace as Python's str.isspace() defines it: tab to carriage
# return, U+001C to U+001F, space, U+0085 and every separator (Zs, Zl, Zp).
WHITESPACE_CLASS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
NOT_WHITESPACE_CLASS = r"[^\t-\r\x1c-\x20\x85\p{Z}]"

# '@' and every non-whitespace character after it (mentions, e-mail domains).
MENTION_PATTERN = "@" + NOT_WHITESPACE_CLASS + "+"
MENTION_PLACEHOLDER = " USER"

# Any code point other than an ASCII letter or digit.
SYMBOL_PATTERN = r"[^a-zA-Z0-9]"

# A run of three or more equal code points; with UNIX_LINES only '\n' is a
# line terminator, so runs of any other character, '\r' included, are found.
REPEAT_PATTERN = r"(?d)(.)\1{2,}"

# A kept word: ASCII letters only, at least three of them.
WORD_PATTERN = r"^[A-Za-z]{3,}$"

# Emoticons and the word each becomes (as 'EMOJI' + word), in the order the
# replacements are applied; later pairs see the output of earlier ones.
EMOTICONS = (
    (":)", "smile"), (":-)", "smile"), (";d", "wink"), (":-E", "vampire"),
    (":(", "sad"), (":-(", "sad"), (":-<", "sad"), (":P", "raspberry"),
    (":O", "surprised"), (":-@", "shocked"), (":@", "shocked"), (":-$", "confused"),
    (":\\", "annoyed"), (":#", "mute"), (":X", "mute"), (":^)", "smile"),
    (":-&", "confused"), ("$_$", "greedy"), ("@@", "eyeroll"), (":-!", "confused"),
    (":-D", "smile"), (":-0", "yell"), ("O.o", "confused"), ("<(-_-)>", "robot"),
    ("d[-_-]b", "dj"), (":'-)", "sadsmile"), (";)", "wink"), (";-)", "wink"),
    ("O:-)", "angel"), ("O*-)", "angel"), ("(:-D", "gossip"), ("=^.^=", "cat"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Full Unicode lower-casing ('İ' becomes 'i' and U+0307)."""
    return F.lower(_col(c))


def mask_urls(c: Column | str) -> Column:
    """Replace each link, up to the next space, by ' URL'."""
    return F.regexp_replace(_col(c), URL_PATTERN, URL_PLACEHOLDER)


def replace_emoticons(c: Column | str) -> Column:
    """Replace the emoticons in sequence, each by 'EMOJI' plus its word."""
    out = _col(c)
    for emoticon, word in EMOTICONS:
        out = F.replace(out, F.lit(emoticon), F.lit("EMOJI" + word))
    return out


def mask_mentions(c: Column | str) -> Column:
    """Replace '@' and the non-whitespace run after it by ' USER'."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, MENTION_PLACEHOLDER)


def strip_symbols(c: Column | str) -> Column:
    """Turn every code point other than an ASCII letter or digit into a space."""
    return F.regexp_replace(_col(c), SYMBOL_PATTERN, " ")


def squeeze_repeats(c: Column | str) -> Column:
    """Shorten each run of three or more equal characters (not '\\n') to two."""
    return F.regexp_replace(_col(c), REPEAT_PATTERN, "$1$1")


def clean_text(c: Column | str) -> Column:
    """All cleaning steps, in their required order."""
    return squeeze_repeats(strip_symbols(mask_mentions(replace_emoticons(
        mask_urls(lowercase(c))))))


def split_words(c: Column | str) -> Column:
    """Split cleaned text on runs of spaces and keep words of 3+ ASCII letters."""
    return F.filter(F.split(_col(c), " +"), lambda w: w.rlike(WORD_PATTERN))


def tokenize(c: Column | str) -> Column:
    """Clean raw post text and split it into words; null text gives null."""
    return split_words(clean_text(c))


def strip_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, like Python's str.strip()."""
    return F.regexp_replace(
        _col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


# Stop words, as tokens have them: three or more letters, no apostrophes.
STOP_WORDS = """
about above after again ain all and any are because been before being below between both can did does
doing down during each few for from further had has have having her here hers herself him himself his
how into its itself just more most myself now once only other our ours ourselves out own same she shes
should shouldve some such than that thatll the their theirs them themselves then there these they this
those through too under until very was were what when where which while who whom why will with won you
youd youll your youre yours yourself yourselves youve
""".split()


def remove_stopwords(tokens: Column | str, stopwords: list[str] | None = None) -> Column:
    """Drop stop words (exact, case-sensitive) from a token array, keeping order and repeats.

    Scoring does not call it: the sentiment features keep every word.
    """
    words = STOP_WORDS if stopwords is None else stopwords
    return F.filter(_col(tokens), lambda w: ~w.isin(words))
