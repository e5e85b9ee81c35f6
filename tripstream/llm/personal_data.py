"""Personal data in texts: validated patterns, and weak supervision for secrets.

E-mail and IP addresses, card and phone numbers are found by pattern.  Access
keys and the like have no fixed form.  For them every long word with a digit, and
a short value assigned to a telling word, is a candidate, on which three labelers vote: its shape, a gazetteer of words in
front of it, and the punctuation around it.  Expectation-maximisation estimates
how reliable each labeler is from how they agree over the whole corpus, and the
resulting soft labels train a naive Bayes classifier that makes the decision,
also where the labelers were silent.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.session import checkpoint

# A match may begin only where a run of its characters begins or the last match
# ended (\G).  Any other start would end in the same way, so nothing is missed,
# and a very long run is read once.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CANDIDATE = r"(?:(?<![A-Za-z0-9_-])|\G)(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+"

#: Words that announce a secret.
SECRET_WORDS = ("token", "secret", "password", "passwd", "api_key", "apikey", "key", "auth", "credential", "bearer")

#: A telling word and a sign of assignment, and the value behind them: short too, but
#: not of letters alone, as in "the key: practice".
TOLD = rf"(?<![A-Za-z])(?i:{'|'.join(SECRET_WORDS)})[\"']?[\x20\t]{{0,3}}[:=][\x20\t]{{0,3}}[\"']?"
TOLD_VALUE = TOLD + r"((?=[A-Za-z]*+[^A-Za-z\s\"',;<>])[^\s\"',;<>]{6,64}+)"

#: Kinds in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

#: Characters in front of a candidate that its labelers see.
CONTEXT = 24

EM_ROUNDS = 50

#: Matches whose places are summed up together.
BLOCK_MATCHES = 128

_SPANS = "array<struct<start:int,end:int,found:string,before:string>>"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once."""
    return F.transform(F.array(value), use)[0]


def pattern_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern``, leftmost first, without overlaps: start and
    end (exclusive) in code points, the matched text and what stands before it.

    With a ``group``, which must end where the match does, only that part counts.
    Places are summed up in blocks, so the work grows with the number of matches.
    """
    parts = [F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)]
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else parts[0]
    zipped = F.arrays_zip(parts[0].alias("match"), parts[1].alias("gap"), values.alias("found"))

    def length(piece: Column) -> Column:
        return F.length(piece["gap"]) + F.length(piece["match"])

    def add(done: Column, piece: Column) -> Column:
        end = done["at"] + length(piece)
        before = F.concat(piece["gap"], F.substring(piece["match"], F.lit(1), F.length(piece["match"]) - F.length(piece["found"])))
        span = F.struct(
            (end - F.length(piece["found"])).alias("start"),
            end.alias("end"),
            piece["found"].alias("found"),
            F.substring(before, -CONTEXT, CONTEXT).alias("before"),
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def spans(block: Column, at: Column) -> Column:
        begin = F.struct(at.alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.aggregate(block, begin, add, lambda done: done["spans"])

    def in_blocks(pieces: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / BLOCK_MATCHES).cast("int"))
        return F.transform(numbers, lambda k: F.slice(pieces, k * BLOCK_MATCHES + 1, BLOCK_MATCHES))

    def placed(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda n, piece: n + length(piece)))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), spans))

    matched = F.filter(zipped, lambda piece: piece["match"].isNotNull())
    none = F.array().cast(_SPANS)
    return _named(matched, lambda pieces: F.when(F.size(pieces) > 0, _named(in_blocks(pieces), placed)).otherwise(none))


def _valid_ip(span: Column) -> Column:
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return span["found"].rlike(rf"^{part}\.{part}\.{part}\.{part}$")


def _valid_card(span: Column) -> Column:
    digits = F.translate(span["found"], " -", "")
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _valid_phone(span: Column) -> Column:
    return F.length(F.translate(span["found"], "+ ().-", "")).between(8, 15)


def _votes(span: Column) -> dict[str, Column]:
    """1 for a secret, 0 against, -1 for no opinion."""
    found, before = span["found"], F.lower(span["before"])
    digits = F.length(F.regexp_replace(found, "[^0-9]", ""))
    mixed = (digits >= 4) & (F.length(found) - digits >= 4) & ~F.contains(found, F.lit("-"))
    named = before.rlike(rf"(?:{'|'.join(SECRET_WORDS)})\W*$")
    return {
        "shape": F.when(mixed & (F.length(found) >= 20), 1).otherwise(0),
        "gazetteer": F.when(named, 1).otherwise(-1),
        "context": F.when(before.rlike(r"[=:]\s*[\"']?$"), 1).when(before.rlike(r"\w\s$"), 0).otherwise(-1),
    }


def _features(span: Column, votes: dict[str, Column]) -> Column:
    """What the final classifier sees of a candidate, each from a small set of values."""
    found = span["found"]
    digits = F.length(F.regexp_replace(found, "[^0-9]", ""))
    return F.array(
        F.concat(F.lit("length:"), F.least(F.floor(F.length(found) / 8), F.lit(10)).cast("string")),
        F.concat(F.lit("digits:"), F.round(digits * 5 / F.length(found)).cast("int").cast("string")),
        F.concat(F.lit("hex:"), found.rlike("^[0-9a-f]+$").cast("string")),
        *(F.concat(F.lit(f"{name}:"), vote.cast("string")) for name, vote in votes.items()),
    )


def agreement(patterns: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """The probability of a secret behind each pattern of votes, from how often
    each occurs: expectation-maximisation over the labelers' reliabilities."""
    belief = {}
    for votes in patterns:
        given = [v for v in votes if v >= 0]
        belief[votes] = (sum(given) + 0.5) / (len(given) + 1)
    for _ in range(EM_ROUNDS):
        total = sum(patterns.values())
        mass = sum(n * belief[votes] for votes, n in patterns.items())
        prior = (mass + 1) / (total + 2)
        rates = []
        for k in range(len(next(iter(patterns)))):
            sides = []
            for secret in (True, False):
                weight = {v: n * (belief[v] if secret else 1 - belief[v]) for v, n in patterns.items()}
                opined = sum(w for v, w in weight.items() if v[k] >= 0)
                # A labeler is taken to be right more often than not, unless the counts say otherwise.
                sides.append((sum(w for v, w in weight.items() if v[k] == 1) + (1.6 if secret else 0.4)) / (opined + 2))
            rates.append(sides)
        for votes in patterns:
            odds = math.log(prior / (1 - prior))
            for vote, (yes, no) in zip(votes, rates, strict=True):
                odds += 0 if vote < 0 else math.log(yes / no) if vote else math.log((1 - yes) / (1 - no))
            belief[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def _weights(rows: DataFrame) -> tuple[float, dict[str, float]] | None:
    """Log odds of the naive Bayes classifier: the prior and one per feature."""
    seen = rows.select(F.explode("candidates").alias("c")).select("c.votes", "c.features")
    counts = seen.groupBy("votes").count().collect()  # at most 27 patterns
    if not counts:
        return None
    belief = agreement({tuple(row["votes"]): row["count"] for row in counts})
    chance = F.lit(0.0)
    for votes, value in belief.items():
        chance = F.when(F.col("votes") == F.array(*map(F.lit, votes)), value).otherwise(chance)
    soft = seen.select("features", chance.alias("p"))
    yes, no = (
        soft.select(F.explode("features").alias("feature"), "p")
        .groupBy("feature")
        .agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")),
        soft.agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).first(),
    )
    total = no
    weights = {
        row["feature"]: math.log((row["yes"] + 1) / (total["yes"] + 2)) - math.log((row["no"] + 1) / (total["no"] + 2))
        for row in yes.collect()  # a few dozen features
    }
    return math.log((total["yes"] + 1) / (total["no"] + 1)), weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) the personal data in its text: for
    each of ``KINDS`` an array of spans with ``start``, ``end`` (exclusive, in
    code points) and the text ``found``, in order of start.

    A null or empty text has none.  Repeated rows are searched each time.  A
    secret never overlaps a span of another kind.  Where the corpus has no
    candidate, nothing is learned and no secret reported.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast(_SPANS)
    digit = text.rlike("[0-9]")
    found = {
        "email": F.when(F.contains(text, F.lit("@")), pattern_spans(text, EMAIL)),
        "ip": F.when(digit, F.filter(pattern_spans(text, IP), _valid_ip)),
        "card": F.when(digit, F.filter(pattern_spans(text, CARD), _valid_card)),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(pattern_spans(text, PHONE), _valid_phone)),
        "candidates": F.when(digit, pattern_spans(text, CANDIDATE)),
        "told": F.when(text.rlike(TOLD), pattern_spans(text, TOLD_VALUE, 1)),
    }
    rows = docs.select("doc_id", *(F.coalesce(spans, none).alias(kind) for kind, spans in found.items()))

    def apart(span: Column) -> Column:
        clash = F.lit(False)
        for kind in KINDS[:4]:
            clash = clash | F.exists(kind, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))
        return ~clash

    def judged(span: Column) -> Column:
        votes = _votes(span)
        return F.struct(
            *(span[c].alias(c) for c in ("start", "end", "found")),
            F.array(*votes.values()).alias("votes"),
            _features(span, votes).alias("features"),
        )

    # The spans are small beside the texts; kept, so that texts are read once.
    told = F.filter("told", lambda s: ~F.exists("candidates", lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))
    every = F.when(F.size("told") > 0, F.array_sort(F.concat("candidates", told))).otherwise(F.col("candidates"))
    rows = rows.withColumn("candidates", every).drop("told")
    rows = checkpoint(rows.withColumn("candidates", F.transform(F.filter("candidates", apart), judged)))
    learned = _weights(rows)
    kept = F.lit(False)
    if learned:
        prior, weights = learned
        table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))

        def kept(span: Column) -> Column:
            return F.aggregate(span["features"], F.lit(prior), lambda odds, f: odds + F.coalesce(table[f], F.lit(0.0))) > 0

    secrets = F.filter("candidates", kept if learned else lambda span: F.lit(False))

    def plain(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "end", "found"))))

    return rows.select("doc_id", *(plain(F.col(k)).alias(k) for k in KINDS[:4]), plain(secrets).alias("secret"))
