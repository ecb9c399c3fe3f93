"""Secrets in text: known formats, and strings that only a random generator writes.

Known formats are found by pattern.  Other long strings are put through a battery of
randomness tests for the encoding that their characters suggest: evenness of the alphabet
(chi-squared), number of runs of digits, and serial correlation.  A string that fails any
test is ordinary.  The rest are secrets unless ordinary writing would look as random by
chance.  That chance comes from a model of written strings (which letters follow each other,
and how often upper case, lower case, digits and signs change); it falls with the length, and
a step-up rule over all strings of a document controls the share of false finds.

Everything here is Spark SQL expressions over one text at a time: nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
KINDS = [*PATTERNS, "random"]
_TOKEN = r"[A-Za-z0-9+/_=-]{20,}"

# Alphabets that generators use, the narrowest first, and the share of digits in each.
ENCODINGS = {"0123456789abcdef": 10 / 16, "0123456789ABCDEF": 10 / 16, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567": 6 / 32,
             "0123456789abcdefghijklmnopqrstuvwxyz": 10 / 36, "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ": 10 / 36,
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=": 10 / 64}

# How strings are written in many languages, names in programs and paths: one row for each
# letter and one for the start of a word, with the share in percent of each letter, A to Z,
# that comes next.  Shares are single base-36 digits; no share is above 35.
_NEXT_LETTER = """
13550130312b6d040d7e221121 g121e101b30e11a10641a00040 c021b10d506511m1042a300010 f114w110g00211910342400010
4157222010164d121jc8121410 a1228710o00701f10734500010 9111s036901415510a73600010 p001o000b01211e10318400010
4264424001265n820398120102 n012q100701112a20071a10000 e011n011f02312b10364711010 d114m110j01811b10044610020
r411o000a00232a90021300010 905bb2b071210271008f310010 1246112011277m350g54523100 h011h002500800a40e36500040
21020100202712111222z01000 d133m130c02132b10366310020 5051i104a0531155117m500020 e011l106g00111910a43400050
4323822051198c160a9c110101 s110z000f00112600111100010 l111d014k01116c10951100020 8181g3018001211a012r100230
823361103116653q029a112011 i111z011c01113610111211032 647645325124643614a6322401""".split()
# The share in percent of lower case, upper case, digits and signs after each of them and at the start.
_NEXT_CLASS = [[85, 3, 1, 11], [33, 58, 1, 8], [8, 3, 68, 21], [70, 10, 2, 18], [62, 22, 1, 15]]
_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS, _SIGNS = "0123456789", "+/_=-"
_SYMBOLS = _LETTERS + "0-"  # one for all digits and one for all signs


def _written_costs() -> list[float]:
    """Minus the log probability of each symbol after each other in a written string.

    The cost of symbol ``j`` (from 1) after symbol ``i`` (0 at the start) is at
    ``i * len(_SYMBOLS) + j - 1``.  Part of each probability is spread evenly, for languages
    and abbreviations that write otherwise.
    """
    def kind(symbol: str) -> int:
        return 4 if not symbol else 3 if symbol == "-" else 2 if symbol == "0" else int(symbol.isupper())

    costs = []
    for before in ["", *_SYMBOLS]:
        for symbol in _SYMBOLS:
            classes = _NEXT_CLASS[kind(before)]
            share = 0.9 * classes[kind(symbol)] / sum(classes) + 0.1 / 4
            if symbol in _LETTERS:
                goes_on = before.isalpha() and not (before.islower() and symbol.isupper())
                row = [int(c, 36) for c in _NEXT_LETTER[ord(before.lower()) - ord("a") if goes_on else 26]]
                share *= 0.85 * row[ord(symbol.lower()) - ord("a")] / sum(row) + 0.15 / 26
            else:
                share /= len(_DIGITS if symbol == "0" else _SIGNS)
            costs.append(round(-math.log(share), 3))
    return costs


_COSTS = " ".join(map(str, _written_costs()))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _places(text: Column, pattern: str, kind: int) -> Column:
    """Character ranges of the matches of ``pattern``, with the matched strings.

    A text is the pieces between matches and the matches in turn, so running lengths give
    the offsets.
    """
    turns = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda piece, match: F.struct(F.length(piece).alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>").alias("found"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + turn["gap"]
        end = begin + F.coalesce(F.length(turn["match"]), F.lit(0))
        place = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), turn["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(turn["match"].isNull(), state["found"]).otherwise(
            F.array_append(state["found"], place)).alias("found"))

    none = F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")
    return F.when(text.rlike(pattern), F.aggregate(turns, start, add, lambda state: state["found"])).otherwise(none)


def _encoding(match: Column) -> Column:
    """``size, digits, alphabet`` of the narrowest encoding that has all characters of a string."""
    found = F.lit(None).cast("struct<size:double,digits:double,alphabet:string>")
    for alphabet, share in reversed(ENCODINGS.items()):
        this = F.struct(F.lit(float(min(64, len(alphabet)))).alias("size"), F.lit(share).alias("digits"),
                        F.lit(alphabet).alias("alphabet"))
        found = F.when(F.length(F.translate(match, alphabet, "")) == 0, this).otherwise(found)
    return found


def _tested(match: Column, encoding: Column) -> Column:
    """``n, size, digits, chi, changes, serial, cost`` of a string: its alphabet, the raw
    statistics and minus the log probability that it is written."""
    n, size = F.length(match).cast("double"), encoding["size"]
    letters = F.filter(F.split(match, ""), lambda c: c != "")
    squares = F.aggregate(F.array_distinct(letters), F.lit(0.0),
                          lambda s, c: s + F.pow(n - F.length(F.replace(match, c)), F.lit(2.0)))
    values = F.transform(letters, lambda c: F.instr(encoding["alphabet"], c).cast("double") - (size + 1) / 2)
    products = F.aggregate(F.zip_with(values, F.slice(values, 2, F.length(match)), lambda a, b: F.coalesce(a * b, F.lit(0.0))),
                           F.lit(0.0), lambda s, x: s + x)
    digits = F.translate(match, _LETTERS + _DIGITS + _SIGNS, "a" * len(_LETTERS) + "0" * len(_DIGITS) + "a" * len(_SIGNS))
    runs = F.length(F.regexp_replace(digits, r"(.)\1+", "$1")).cast("double") - 1
    return F.struct(n.alias("n"), size.alias("size"), encoding["digits"].alias("digits"), (squares * size / n - n).alias("chi"),
                    runs.alias("changes"), (products / (n * (size * size - 1) / 12)).alias("serial"), _cost(match).alias("cost"))


def _cost(match: Column) -> Column:
    """Minus the log probability of a string under the model of written strings."""
    plain = F.translate(match, _DIGITS + _SIGNS, "0" * len(_DIGITS) + "-" * len(_SIGNS))
    symbols = F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.instr(F.lit(_SYMBOLS), c))
    costs = F.split(F.lit(_COSTS), " ").cast("array<double>")
    steps = _once(symbols, lambda s: F.zip_with(F.concat(F.array(F.lit(0)), s), s, lambda before, symbol: F.coalesce(
        F.get(costs, before * len(_SYMBOLS) + symbol - 1), F.lit(0.0))))
    return F.aggregate(steps, F.lit(0.0), lambda total, x: total + x)


def random_chance(tests: Column, reject_z: float = 3.3) -> Column:
    """Chance that ordinary writing looks as random as a string does; 1 if any test of the
    battery says that the string is not random.

    The chance is bounded by Markov's inequality: a written string is ``r`` times likelier
    under the generator than under the model of written strings with a chance of at most ``1 / r``.
    """
    n, changes = tests["n"], tests["changes"]
    free = tests["size"] - 1
    uneven = (F.pow(F.greatest(tests["chi"], F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    change = 2 * tests["digits"] * (1 - tests["digits"])
    runs = F.abs(changes - (n - 1) * change) / F.sqrt((n - 1) * change * (1 - change))
    serial = F.abs(tests["serial"]) * F.sqrt(n)
    is_random = (uneven < reject_z) & (runs < reject_z) & (serial < reject_z)
    return F.when(is_random, F.least(F.lit(1.0), F.exp(n * F.log(tests["size"]) - tests["cost"]))).otherwise(1.0)


def _span(place: Column) -> Column:
    return F.struct(place["start"].alias("start"), place["kind"].alias("kind"), place["end"].alias("end"))


def _known_spans(text: Column) -> Column:
    assign, access, digits = [_places(text, pattern, kind) for kind, pattern in enumerate(PATTERNS.values())]
    assign = F.filter(assign, lambda p: F.length(F.regexp_extract(p["match"], ASSIGNMENT, 2)) >= 6)
    return F.array_sort(F.transform(F.concat(assign, access, digits), _span))


def _random_spans(text: Column, false_share: float) -> Column:
    tokens = F.filter(_places(text, _TOKEN, len(PATTERNS)), lambda p: p["match"].rlike("[A-Za-z]"))
    tested = F.transform(tokens, lambda p: F.struct(
        _span(p).alias("span"), _once(_encoding(p["match"]), lambda e: _tested(p["match"], e)).alias("tests")))
    judged = F.transform(tested, lambda t: F.struct(t["span"].alias("span"), random_chance(t["tests"]).alias("chance")))

    def most(chances: Column) -> Column:
        """Step-up rule: the i-th smallest of m chances may be at most i / m of the level."""
        return F.array_max(F.filter(chances, lambda c, i: c <= (i + 1) * false_share / F.size(chances)))

    def passing(tokens: Column) -> Column:
        limit = _once(F.array_sort(F.transform(tokens, lambda t: t["chance"])), most)
        return _once(limit, lambda at_most: F.transform(F.filter(tokens, lambda t: t["chance"] <= at_most), lambda t: t["span"]))

    return _once(judged, passing)


def secrets_in(text: Column, false_share: float = 1e-4) -> Column:
    """``known, random``: the spans of all secrets of a text, in order of place.

    A span is ``start, kind, end``: ``kind`` is a position in ``KINDS`` and offsets count
    characters, the end excluded.  Matches of known formats (``known``) are leftmost and
    without overlap within each kind; ``random`` has random strings elsewhere.  Among the
    strings tested in a text, ``false_share`` bounds the expected share of false ones.
    NULL and empty texts have no spans.
    """
    def apart(both: Column) -> Column:
        free = F.filter(both["random"], lambda r: ~F.exists(
            both["known"], lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
        return F.struct(both["known"].alias("known"), free.alias("random"))

    return _once(F.struct(_known_spans(text).alias("known"), _random_spans(text, false_share).alias("random")), apart)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_share: float = 1e-4) -> DataFrame:
    """``id, known, random`` for every row of ``docs``; see ``secrets_in``.

    Rows that repeat an id are searched each on its own.
    """
    return docs.select(F.col(id_col), F.inline(F.array(secrets_in(F.col(text_col), false_share))))


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, span: Column) -> Column:
        kept = F.concat(state["out"], text.substr(state["at"] + 1, span["start"] - state["at"]), F.lit(mask))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], kept).otherwise(state["out"]).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(
        spans, start, add, lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))).otherwise(text)


def without_secrets(text: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every secret replaced by ``mask``; a text without secrets stays as it is."""
    return _once(secrets_in(text), lambda found: _once(
        F.array_sort(F.concat(found["known"], found["random"])), lambda spans: masked(text, spans, mask)))
