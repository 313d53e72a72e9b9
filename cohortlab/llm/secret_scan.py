"""Credentials in texts: known forms, and strings that look random.

Three kinds have a fixed form (an assignment to a password-like name, an access
key id, a long hexadecimal string). Further spans come from the Shannon entropy
of a window sliding over long strings of one character class. All of it is built
from column expressions, so no text leaves the JVM.

Odd input: a null text counts as empty and has no spans. Positions are code
points, ends exclusive. Columns other than those named are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.sources.tables import read_table

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
LONG_HEX = r"[0-9a-f]{24,}"

WINDOW = 24
#: Character class: its long strings, its symbols, least entropy of a window in bits.
#: Fewer symbols give random strings less entropy. The least values of the last two
#: classes lose about one in a hundred random strings of ``WINDOW`` characters, from 36
#: symbols in lower case and from the 32 of base32 in upper case.
CLASSES = {
    "random_text": (r"[A-Za-z0-9+/_-]{24,}",
                    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", 4.0),
    "random_hex": (r"[0-9A-Fa-f]{24,}", "0123456789abcdef", 3.0),
    "random_lower": (r"[a-z0-9]{24,}", "abcdefghijklmnopqrstuvwxyz0123456789", 3.6),
    "random_upper": (r"[A-Z0-9]{24,}", "abcdefghijklmnopqrstuvwxyz0123456789", 3.5),
}
#: Harmless parts of long strings, from one separator to the next: samples, fillers,
#: counted-up digits. What stands beside them may still be a secret.
HARMLESS_PART = (r"(?i)(?<![^/_-])[^/_-]*(?:example|sample|placeholder|changeme|x{6,}|0{8,}|"
                 r"12345678|abcdefgh)[^/_-]*")
UUID = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
#: What is left of a random-looking string beside a known span counts as secret if
#: letters and digits mix in it or no separator stands between; plain words there, such
#: as a file name's, don't.
MIXED = r"[0-9][^/_-]*[A-Za-z]|[A-Za-z][^/_-]*[0-9]|^[^/_-]+$"
SPAN = "struct<start:int,order:int,kind:string,end:int>"
BLOCK = 64


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def gathered(items: Column, element: str, start: dict[str, Column], step) -> Column:
    """Fold over ``items`` and gather what the steps give, as one array a block.

    ``step(state, item)`` returns the next values of the fields in ``start``, an
    element of type ``element`` and whether to keep it. Every step of a fold copies
    its state, so a first pass finds the fields at the start of each block of
    ``BLOCK`` items, and the second gathers block by block.
    """
    none = F.array().cast(f"array<{element}>")

    def fields(state: Column, item: Column) -> Column:
        return F.struct(*[value.alias(name) for name, value in step(state, item)[0].items()])

    def add(state: Column, item: Column) -> Column:
        _, new, wanted = step(state["now"], item)
        out = F.when(wanted, F.concat(state["out"], F.array(new.cast(element)))).otherwise(state["out"])
        return F.struct(fields(state["now"], item).alias("now"), out.alias("out"))

    def gather(blocks: Column) -> Column:
        first = F.array(F.struct(*[value.alias(name) for name, value in start.items()]))
        starts = F.aggregate(blocks, first, lambda past, block: F.concat(past, F.array(
            F.aggregate(block, F.element_at(past, -1), fields))))
        # The state after the last block has no block beside it.
        return F.filter(F.transform(
            F.arrays_zip(blocks.alias("block"), starts.alias("start")),
            lambda b: F.aggregate(b["block"], F.struct(b["start"].alias("now"), none.alias("out")),
                                  add, lambda state: state["out"])), lambda out: F.size(out) > 0)

    return bound(bound(items, lambda all_items: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(BLOCK)),
        lambda i: F.slice(all_items, i, BLOCK))), gather)


def spans_of(text: Column, pattern: str, kind: str, order: int, accepted=None) -> Column:
    """Spans of the leftmost non-overlapping matches that ``accepted`` holds for.

    The pieces between the matches and the matches themselves add up to the
    text, so their running length gives the positions.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("between"),
                         F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"))

    def step(state: Column, part: Column):
        start = state["at"] + F.length(part["between"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        wanted = part["match"].isNotNull()
        if accepted is not None:
            wanted = wanted & accepted(part["match"])
        return {"at": end}, F.struct(start, F.lit(order), F.lit(kind), end), wanted

    return F.flatten(gathered(parts, SPAN, {"at": F.lit(0)}, step))


def window_entropy(string: Column, symbols: str, window: int = WINDOW) -> Column:
    """Largest Shannon entropy in bits of any ``window`` characters in a row.

    One pass: the count of the entering symbol goes up, that of the leaving one
    goes down, and the sum of n log n changes by these two terms alone.
    """
    chars = F.split(string, "")
    steps = F.arrays_zip(chars.alias("enters"), F.concat(
        F.array_repeat(F.lit(""), window), chars).alias("leaves"))

    def n_log_n(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def step(state: Column, pair: Column) -> Column:
        enters = F.instr(F.lit(symbols), pair["enters"]) - 1
        leaves = F.when(pair["leaves"] != "", F.instr(F.lit(symbols), pair["leaves"]) - 1)
        up = F.get(state["counts"], enters)
        down = F.get(state["counts"], leaves) + F.when(enters == leaves, 1).otherwise(0)
        total = (state["total"] + n_log_n(up + 1) - n_log_n(up)
                 + F.coalesce(n_log_n(down - 1) - n_log_n(down), F.lit(0.0)))
        counts = F.transform(state["counts"], lambda n, i: n + F.when(i == enters, 1).otherwise(0)
                             - F.when(i == leaves, 1).otherwise(0))
        seen = state["seen"] + 1
        entropy = F.when(seen >= window, F.log2(F.lit(float(window))) - total / window)
        return F.struct(counts.alias("counts"), total.alias("total"), seen.alias("seen"),
                        F.greatest(state["most"], entropy).alias("most"))

    start = F.struct(F.array_repeat(F.lit(0), len(symbols)).alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(0).alias("seen"), F.lit(0.0).alias("most"))
    # Beyond the last character only the trailing copies are left to leave.
    return F.aggregate(F.slice(steps, F.lit(1), F.length(string)), start, step,
                       lambda state: state["most"])


def beside_known(text: Column, known: Column, random: Column) -> Column:
    """The ``random`` spans without what ``known`` spans cover.

    One pass over all spans by start. A random string is held back until the next
    one: a known span cuts off what stands before it, and random strings that
    overlap count as one, named after the first.
    """
    def item(span: Column, is_random: bool) -> Column:
        return F.struct(span["start"], span["order"], span["kind"], span["end"],
                        F.lit(is_random).alias("random"))

    last = F.struct(F.lit(2**31 - 1).alias("start"), F.lit(0).alias("order"), F.lit("").alias("kind"),
                    F.lit(2**31 - 1).alias("end"), F.lit(True).alias("random"))
    items = F.concat(F.array_sort(F.concat(F.transform(known, lambda s: item(s, False)),
                                           F.transform(random, lambda s: item(s, True)))), F.array(last))

    def step(state: Column, span: Column):
        held_on = span["random"] & (span["start"] < state["to"])
        begins = span["random"] & ~held_on
        known_to = F.when(span["random"], state["known_to"]).otherwise(
            F.greatest(state["known_to"], span["end"]))
        to = F.least(state["to"], span["start"])
        fields = {
            "known_to": known_to,
            "from": F.when(begins, F.greatest(span["start"], state["known_to"]))
                     .when(held_on, state["from"]).otherwise(F.greatest(state["from"], span["end"])),
            "to": F.when(begins, span["end"]).when(held_on, F.greatest(state["to"], span["end"]))
                   .otherwise(state["to"]),
            "cut": F.when(begins, span["start"] < state["known_to"]).when(held_on, state["cut"])
                    .otherwise(state["cut"] | (span["start"] < state["to"])),
            "order": F.when(begins, span["order"]).otherwise(state["order"]),
            "kind": F.when(begins, span["kind"]).otherwise(state["kind"])}
        cut = state["cut"] | (~span["random"] & (span["start"] < state["to"]))
        part = F.substring(text, state["from"] + 1, to - state["from"])
        wanted = ~held_on & (state["from"] < to) & F.when(cut, part.rlike(MIXED)).otherwise(True)
        return fields, F.struct(state["from"], state["order"], state["kind"], to), wanted

    start = {"known_to": F.lit(0), "from": F.lit(0), "to": F.lit(0), "cut": F.lit(False),
             "order": F.lit(0), "kind": F.lit("")}
    return F.flatten(gathered(items, SPAN, start, step))


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus two arrays of spans (start, order, kind, end), each sorted:
    ``known_spans`` of fixed forms and ``secret_spans`` with the random-looking
    strings too, without the parts that known spans cover. Columns of ``docs`` with
    these names are replaced."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.array_sort(F.concat(
        spans_of(text, ASSIGNMENT, "assign", 0,
                 lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= 6),
        spans_of(text, ACCESS_KEY, "access", 1), spans_of(text, LONG_HEX, "hex", 2)))

    def random_looking(symbols: str, least: float):
        def random_part(part: Column) -> Column:
            string = F.lower(part) if symbols.upper().count("A") == 1 else part
            mixed = (F.length(part) >= WINDOW) & part.rlike("[0-9]") & part.rlike("[A-Za-z]")
            return mixed & (F.when(mixed, window_entropy(string, symbols)) >= least)

        def accepted(match: Column) -> Column:
            parts = F.split(F.regexp_replace(match, HARMLESS_PART, " "), " ")
            return ~match.rlike(UUID) & F.exists(parts, random_part)
        return accepted

    more = F.concat(*[spans_of(text, pattern, kind, 3 + i, random_looking(symbols, least))
                      for i, (kind, (pattern, symbols, least)) in enumerate(CLASSES.items())])
    found = docs.withColumn("known_spans", known)
    return found.withColumn("secret_spans", F.array_sort(F.concat(
        "known_spans", beside_known(text, F.col("known_spans"), more))))


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; no row goes
    and no other column changes. A null text stays null."""
    rows = find_secrets(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))

    def gap(state: Column, span: Column):
        return ({"at": F.greatest(state["at"], span["end"])},
                F.struct(F.greatest(state["at"], F.lit(0)), span["start"]), span["start"] > state["at"])

    # The texts between secrets; one past the end closes the last. Secrets that touch
    # share a mask. Each block is cut out of the text once, then its gaps out of the block.
    end = F.length("text") + 1
    spans = F.concat("secret_spans", F.array(F.struct(end, F.lit(9), F.lit(""), end).cast(SPAN)))
    blocks = gathered(spans, "struct<start:int,end:int>", {"at": F.lit(-1)}, gap)

    def cut(block: Column) -> Column:
        first, last = block[0]["start"], F.element_at(block, -1)["end"]
        part = F.array(F.substring(F.col("text"), first + 1, last - first))
        return F.flatten(F.transform(part, lambda t: F.transform(
            block, lambda g: F.substring(t, g["start"] - first + 1, g["end"] - g["start"]))))

    masked = F.array_join(F.flatten(F.transform(blocks, cut)), mask)
    text = F.when(F.size("secret_spans") > 0, masked).otherwise(F.col("text"))
    return rows.select(F.col("row").withField(text_col, text).alias("row")).select("row.*")


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and the spans."""
    found = find_secrets(read_table(spark, base_dir, "documents", ["doc_id", "text"]))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known_spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(joined("known_spans"), 256).alias("base_sha256"),
                        joined("secret_spans").alias("spans"))
