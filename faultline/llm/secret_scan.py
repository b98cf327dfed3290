"""Secrets in texts: by pattern, and by tests for randomness.

Patterns find assignments to names like password, access keys and long hex strings. Beyond
them, every token of 20 or more characters from an encoding's alphabet is put to a battery of
tests:

* the chi-squared statistic of its characters against an even use of the alphabet,
* the number of runs above and below the middle of the alphabet,
* the correlation of each character with the next,
* how rare its letters are in words, and how often digits, capitals and small letters take turns.

The alphabet is the smallest of hex, base 32, base 36, base 62 and base 64 that holds the token;
hex and base 36 count in either case. Padding is not tested.

The runs and the correlation drop tokens that no random source would give. The first and the last
test together yield the chance that ordinary text looks so random, which is small for short keys
too. Among the tokens of one alphabet and length class the Benjamini-Hochberg procedure then bounds
the share of false finds. Ranks come from counts per p-value step; no sort of all tokens is needed.

Null texts count as empty. Everything runs in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from faultline.llm.storage import store

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: From the smallest to the largest.
ALPHABETS = {"hex": DIGITS + "abcdef", "upper hex": DIGITS + "ABCDEF", "base32": UPPER + "234567",
             "base36": DIGITS + LOWER, "upper base36": DIGITS + UPPER, "base62": DIGITS + LOWER + UPPER,
             "base64": UPPER + LOWER + DIGITS + "+/-_="}
PADDING = "(?<=[^=])={1,6}$"
#: The chances that two and that three characters of ordinary text are equal.
TEXT_REPEATS, TEXT_TRIPLES = 0.06, 0.0048
#: Letters by their rarity in European languages, in bits; other characters count as the mean.
RARITY = {3: "e", 4: "ainorst", 5: "cdhlmu", 6: "bfgkpvwy", 8: "jqxz"}
#: Ordinary text of n characters has n * TEXT_RARITY bits and n * TEXT_PIECES pieces; a further piece
#: counts PIECE_BITS. The sum spreads by TEXT_SPREAD * sqrt(n). Set by the long names in program code.
TEXT_RARITY, TEXT_PIECES, PIECE_BITS, TEXT_SPREAD = 4.5, 0.17, 5, 2.0
PIECE = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
STEPS_PER_TEN = 50
#: Matches whose lengths are added up one by one.
BLOCK = 128


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _running_totals(numbers: Column) -> Column:
    """The sum of ``numbers`` up to each place. Totals of whole blocks keep long arrays from costing the
    square of their length."""
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda x, y: x + y)

    def add(numbers: Column, before: Column) -> Column:
        return F.transform(numbers, lambda _, i: F.get(before, F.floor(i / BLOCK).cast("int"))
                           + total(F.slice(numbers, i - i % BLOCK + 1, i % BLOCK + 1)))

    def blocks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(numbers), F.lit(BLOCK))
        totals = F.transform(starts, lambda at: total(F.slice(numbers, at + 1, F.lit(BLOCK))))
        before = _let(totals, lambda sums: F.transform(sums, lambda _, i: total(F.slice(sums, F.lit(1), i))))
        return _let(before, lambda before: add(numbers, before))

    return _let(numbers, blocks)


def _matches(pattern: str, kind: str) -> Column:
    """All matches as structs (start, end, kind, value), in order, in code points."""
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    gaps = F.split("text", pattern, -1)

    def spans(values: Column) -> Column:
        lengths = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda gap, value: F.length(gap) + F.length(value))
        return F.zip_with(values, _running_totals(lengths), lambda value, end: F.struct(
            (end - F.length(value)).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("value")))

    return _let(values, spans)


def _upper_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z`` (a polynomial with errors below 1e-7)."""
    x = F.abs(z) / 2 ** 0.5
    t = 1 / (1 + 0.3275911 * x)
    tail = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    tail = F.least(tail * F.exp(-x * x), F.lit(1.0)) / 2
    return F.when(z >= 0, tail).otherwise(1 - tail)


def battery(tokens: DataFrame) -> DataFrame:
    """``tokens`` (value) with ``encoding``, ``p_text``, ``p_runs`` and ``p_serial`` appended.

    ``p_text`` is small if ordinary text would hardly use its characters so evenly and mix rare
    letters, digits and capitals so often; the others are small if a random source would hardly give such runs or such a correlation.
    """
    body = F.col("body")
    encoding = F.coalesce(*(F.when(body.rlike(f"^[{alphabet}]+$"), name) for name, alphabet in ALPHABETS.items()
                            if name != "base64"), F.lit("base64"))
    alphabets = F.create_map(*(F.lit(x) for pair in ALPHABETS.items() for x in pair))
    chars = tokens.withColumn("body", F.regexp_replace("value", PADDING, "")).withColumn("encoding", encoding)
    chars = chars.withColumn("alphabet", F.element_at(alphabets, F.col("encoding")))
    chars = chars.withColumn("codes", F.transform(F.split("body", ""), lambda c: F.instr(F.col("alphabet"), c).cast("double")))
    chars = chars.withColumn("n", F.size("codes").cast("double")).withColumn("a", F.length("alphabet").cast("double"))

    def total(column: Column) -> Column:
        return F.aggregate(column, F.lit(0.0), lambda x, y: x + y)

    # pairs of equal characters, from the count of each character of the alphabet
    counts = F.transform(F.split("alphabet", ""), lambda c: F.col("n") - F.length(F.replace("body", c, F.lit(""))))
    chars = chars.withColumn("squares", total(F.transform(counts, lambda c: c * c)))
    chars = chars.withColumn("chi2", F.col("a") / F.col("n") * F.col("squares") - F.col("n"))
    n, a = F.col("n"), F.col("a")
    text_chi2 = a * (1 + (n - 1) * F.greatest(F.lit(TEXT_REPEATS), 1.6 / a)) - n
    spread = a * F.sqrt(4 * n * (TEXT_TRIPLES - TEXT_REPEATS ** 2) + 2 * TEXT_REPEATS)

    small = F.lower("body")
    rarity = sum((bits - TEXT_RARITY) * (n - F.length(F.translate(small, letters, ""))) for bits, letters in RARITY.items())
    pieces = F.regexp_count("body", F.lit(PIECE)) - TEXT_PIECES * n
    odd = (rarity + PIECE_BITS * pieces) / (TEXT_SPREAD * F.sqrt(n))
    # both values rise with each other; at a correlation of 0.5 their sum has the variance 3
    unlike_text = ((text_chi2 - F.col("chi2")) / spread + odd) / 3 ** 0.5

    high = F.transform("codes", lambda c: (c > F.col("a") / 2).cast("double"))
    chars = chars.withColumn("high", high).withColumn("ones", total(F.col("high"))).withColumn("mean", total(F.col("codes")) / n)
    following = F.slice("high", F.lit(2), F.size("high") - 1)
    changes = total(F.zip_with(F.slice("high", F.lit(1), F.size("high") - 1), following, lambda x, y: F.abs(x - y)))
    expected = 2 * F.col("ones") * (n - F.col("ones")) / n
    runs = (changes - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.25)))
    centred = F.transform("codes", lambda c: c - F.col("mean"))
    chars = chars.withColumn("centred", centred)
    products = total(F.zip_with(F.slice("centred", F.lit(1), F.size("centred") - 1),
                                F.slice("centred", F.lit(2), F.size("centred") - 1), lambda x, y: x * y))
    power = F.greatest(total(F.transform("centred", lambda c: c * c)), F.lit(1e-9))
    return (chars.withColumn("p_text", _upper_tail(unlike_text))
            .withColumn("p_runs", 2 * _upper_tail(F.abs(runs)))
            .withColumn("p_serial", 2 * _upper_tail(F.abs(products / power * F.sqrt(n))))
            .select(*tokens.columns, "encoding", "p_text", "p_runs", "p_serial"))


def discoveries(tested: DataFrame, share: float = 0.05, level: float = 0.001) -> DataFrame:
    """The tokens that count as random, with at most ``share`` false ones expected per class."""
    step = F.floor(-F.log10(F.greatest("p_text", F.lit(1e-30))) * STEPS_PER_TEN).cast("int")
    classed = tested.withColumn("step", step).withColumn("size", F.floor(F.log2(F.length("value"))).cast("int"))
    steps = classed.groupBy("encoding", "size", "step").agg(F.count("*").alias("n"))
    # at most 1,501 steps per class
    down = Window.partitionBy("encoding", "size")
    ranked = (steps.withColumn("rank", F.sum("n").over(down.orderBy(F.desc("step"))))
              .withColumn("all", F.sum("n").over(down)))
    passed = F.pow(F.lit(10.0), -F.col("step") / STEPS_PER_TEN) <= share * F.col("rank") / F.col("all")
    cuts = ranked.where(passed).groupBy("encoding", "size").agg(F.min("step").alias("cut"))
    return (classed.join(cuts, ["encoding", "size"]).where(F.col("step") >= F.col("cut"))
            .where((F.col("p_runs") >= level) & (F.col("p_serial") >= level)).select(tested.columns))


def _free_tokens(found: DataFrame) -> DataFrame:
    """The tokens of each row of ``found`` (row, base, tokens) that no base span overlaps, one row each."""
    def rows(spans: DataFrame, column) -> DataFrame:
        return spans.select("row", F.explode(column).alias("span")).select("row", "span.*")

    # Of the base spans that start before a token's end, the one that reaches furthest decides.
    is_base = F.col("kind") != "random"
    before = (Window.partitionBy("row").orderBy(F.when(is_base, F.col("start")).otherwise(F.col("end")), is_base)
              .rowsBetween(Window.unboundedPreceding, 0))
    mixed = rows(found.where(F.size("base") > 0), F.concat("base", "tokens"))
    mixed = mixed.withColumn("reach", F.max(F.when(is_base, F.col("end"))).over(before))
    mixed = mixed.where(~is_base & (F.coalesce("reach", F.lit(0)) <= F.col("start"))).drop("reach")
    return rows(found.where(F.size("base") == 0), F.col("tokens")).unionByName(mixed)


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for each row of ``docs``: all secrets as structs (start, end, kind, value).

    Kinds are assign, access, hex and random; starts and ends count code points, the end
    exclusive. Random spans that overlap one of the others are left out.
    """
    assign = F.filter(_matches(ASSIGN, "assign"), lambda x: F.length(F.regexp_extract(x["value"], ASSIGN, 2)) >= 8)
    access = F.filter(_matches(ACCESS, "access"), lambda x: F.length(x["value"]) >= 16)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = F.concat(assign, access, _matches(HEX, "hex"))
    found = texts.select("doc_id", F.monotonically_increasing_id().alias("row"), base.alias("base"),
                         _matches(TOKEN, "random").alias("tokens"))
    found = store(found, "spans")
    random = (discoveries(store(battery(_free_tokens(found)), "tested")).groupBy("row")
              .agg(F.collect_list(F.struct("start", "end", "kind", "value")).alias("more")))
    return found.join(random, "row", "left").select(
        "doc_id", F.concat("base", F.coalesce("more", F.slice("base", 1, 0))).alias("spans"))
