"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict rules find what is certain, but read neighbouring numbers as one and then lose them all.
Beyond them, a generator proposes every digit group and every short run of neighbouring groups as a card
or phone number or an IP address, and boosted trees judge these by their format and context; of those
that pass the calibrated score and overlap, the best are kept.  The
trees learn from the texts themselves: what the strict rules find are known numbers, other proposals
are not, and the trees never see a plus sign, so they recognise phone numbers written the same way
without one.  Everything done to texts is a column expression, the trained trees too: Spark runs no
Python code on the rows.  The trees are fitted on the driver, to counts of equal formats.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

#: Strict patterns.  They match what the plain forms match and read each text once: possessive
#: quantifiers, and no start inside a run whose beginning has failed.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Neighbouring digit groups, from nine characters on, and one group with what is before it.
RUN = r"\+?\(?[0-9](?=[\x20().0-9-]{8})[0-9]*+(?:[\x20().-]{1,4}[0-9]++)*+"
PART = r"[^0-9]*+[0-9]++"
#: A phone number of 15 digits in pairs has eight groups.
MOST_GROUPS = 8
#: The usual ways to write a card number.
CARD_FORM = (r"^(?:[0-9]+|(?:[0-9]{4}[\x20-]){3}[0-9]{1,4}(?:[\x20-][0-9]{1,3})?"
             r"|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4,5})$")
CONTEXT = r"(?i)\b(?:tel|phone|call|fax|mobile|cell|sms|whatsapp|contact)\b"
#: Spans added in one step of a scan: steps keep the work on a text with very many matches linear.
STEP = 256
TREES, DEPTH, PRECISION = 8, 3, 0.99
#: Thresholds tried for a feature, and the weight of all trees but the first.
MOST_CUTS, RATE = 31, 0.1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _cut(text: Column, pattern: str) -> Column:
    """The matches of a pattern and the gaps before, between and behind them."""
    return F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                    F.split(text, pattern).alias("gaps"))


def find_matches(text: Column, pattern: str) -> Column:
    """All matches, leftmost and without overlap: array of ``start`` and ``end`` (characters, end
    exclusive), ``match``, and the text ``before`` (up to 24 characters) and ``after`` (one)."""
    def context(cut: Column) -> Column:
        return F.transform(cut["found"], lambda m, k: F.struct(
            m.alias("match"), F.char_length(F.get(cut["gaps"], k)).alias("skip"),
            F.right(F.get(cut["gaps"], k), F.lit(24)).alias("before"),
            F.left(F.get(cut["gaps"], k + 1), F.lit(1)).alias("after")))

    none = F.lit([]).cast("array<struct<start:int,end:int,match:string,before:string,after:string>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["skip"]
        end = start + F.char_length(part["match"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), part["match"].alias("match"),
            part["before"].alias("before"), part["after"].alias("after")))).alias("spans"))

    def walk(parts: Column) -> Column:
        begun = F.array(F.struct(F.lit(0).alias("at"), none.alias("spans")))
        steps = F.aggregate(F.sequence(F.lit(0), F.floor(F.size(parts) / STEP).cast("int")), begun,
                            lambda done, k: F.concat(done, F.array(F.aggregate(
                                F.slice(parts, k * STEP + 1, F.lit(STEP)), F.struct(
                                    F.element_at(done, -1)["at"].alias("at"), none.alias("spans")), add))))
        return F.when(F.size(parts) > 0, F.flatten(F.transform(steps, lambda s: s["spans"]))).otherwise(none)

    return _let(_let(_cut(text, pattern), context), walk)


def _scan(items: Column, carry: Column, step: Callable[[Column, Column], Column], out: str) -> Column:
    """One output for each item, in order: ``step(carry, item)`` gives the next ``carry`` and an ``out`` of
    the given type.  Outputs are gathered in steps, so long arrays aren't copied for each item."""
    def add(done: Column, item: Column) -> Column:
        return _let(step(done["carry"], item), lambda next: F.struct(
            next["carry"].alias("carry"), F.concat(done["outs"], F.array(next["out"])).alias("outs")))

    def begun(value: Column) -> Column:
        return F.struct(value.alias("carry"), F.from_json(F.lit("[]"), f"array<{out}>").alias("outs"))

    def walk(items: Column) -> Column:
        steps = F.aggregate(F.sequence(F.lit(0), F.floor(F.size(items) / STEP).cast("int")), F.array(begun(carry)),
                            lambda done, k: F.concat(done, F.array(F.aggregate(
                                F.slice(items, k * STEP + 1, F.lit(STEP)), begun(F.element_at(done, -1)["carry"]), add))))
        return F.flatten(F.transform(steps, lambda s: s["outs"]))

    return _let(items, walk)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, k: _let(d.cast("int"), lambda n: F.when(
        k % 2 == 0, n).when(n > 4, 2 * n - 9).otherwise(2 * n)))
    return F.aggregate(each, F.lit(0), lambda total, n: total + n) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    """The rule that a match of the kind's pattern must also meet."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return _let(_digits(match), lambda digits: F.when(
            F.length(digits).between(12, 19), _luhn(digits)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _rule(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["match"])


_HINT = {"email": "@", "phone": "+", "ip": "."}


def _strict(text: Column, kind: str) -> Column:
    spans = F.filter(find_matches(text, PATTERNS[kind]), _rule(kind))
    # A text without the character that every match holds is not searched.
    return F.when(text.contains(_HINT[kind]), spans) if kind in _HINT else spans


def _proposals(text: Column) -> Column:
    """Proposed numbers of every run of neighbouring digit groups: ``start``, ``end``, ``match`` (without
    a plus sign), ``plus``, ``before``, ``after``, and whether it meets the rule for ``card`` or ``ip``."""
    def of_run(run: Column) -> Column:
        return _let(find_matches(run["match"], PART), lambda parts: F.flatten(F.transform(
            parts, lambda part, k: from_part(run, parts, part, k))))

    def from_part(run: Column, parts: Column, part: Column, k: Column) -> Column:
        def proposal(given: Column) -> Column:
            match = F.regexp_replace(given["joined"], r"^[^0-9]*?(?=\+?\(?[0-9])", "")
            end = run["start"] + part["start"] + F.length(given["joined"])
            return _let(match, lambda m: F.struct(
                (end - F.length(m)).alias("start"), end.alias("end"), F.ltrim(m, F.lit("+")).alias("match"),
                m.startswith("+").alias("plus"),
                F.when(k == 0, run["before"]).otherwise(F.concat(run["before"], F.lit(" "))).alias("before"),
                F.when(k + given["n"] == F.size(parts), run["after"]).otherwise(" ").alias("after"),
                (m.rlike(f"^{PATTERNS['card']}$") & _valid("card", m)).alias("card"), _valid("ip", m).alias("ip")))

        def usable(given: Column) -> Column:
            return F.length(_digits(given["joined"])).between(9, 19) | ((given["n"] == 4) & given["joined"].rlike(r"[0-9](?:\.[0-9]+){3}$"))

        # Each group with the next ones, as text.
        tried = F.transform(F.slice(parts, k + 1, F.lit(MOST_GROUPS)), lambda p, n: F.struct(
            (n + 1).alias("n"), F.array_join(F.transform(F.slice(parts, k + 1, n + 1), lambda q: q["match"]), "").alias("joined")))
        return F.transform(F.filter(tried, usable), proposal)

    runs = F.filter(find_matches(text, RUN), lambda run: F.length(_digits(run["match"])) >= 9)
    return F.filter(F.flatten(F.transform(runs, of_run)), lambda s: s["card"] | s["ip"] | _valid("phone", s["match"]))


def _compared(text: Column, base: Column) -> Column:
    """The proposals by their end, each as ``span`` with how it lies to the strict spans: whether it
    touches one (``taken``), is a known ``number``, or is the last part of one (``cut``)."""
    def event(pos: Column, order: int, kind: Column, start: Column, end: Column, span: Column) -> Column:
        return F.struct(pos.alias("pos"), F.lit(order).alias("order"), start.alias("start"), end.alias("end"),
                        kind.alias("kind"), span.alias("span"))

    def compare(proposals: Column) -> Column:
        none = F.get(proposals, F.lit(-1))
        # At one place, strict spans that end there come first and those that begin there last.
        events = F.array_sort(F.concat(
            F.transform(base, lambda b: event(b["end"], 0, b["kind"], b["start"], b["end"], none)),
            F.transform(proposals, lambda s: event(s["end"], 1, F.lit(""), s["start"], s["end"], s)),
            F.transform(base, lambda b: event(b["start"], 2, b["kind"], b["start"], b["end"], none))))

        def step(carry: Column, e: Column) -> Column:
            same = F.filter(carry["ended"], lambda b: b["end"] == e["end"])
            known = F.exists(same, lambda b: (b["start"] == e["start"]) & (b["kind"] != "email"))
            return F.struct(
                F.struct(F.when(e["order"] == 2, F.greatest(carry["covered"], e["end"])).otherwise(carry["covered"]).alias("covered"),
                         F.when(e["order"] == 0, F.concat(same, F.array(F.struct(
                             e["start"].alias("start"), e["end"].alias("end"), e["kind"].alias("kind"))))).otherwise(
                                 carry["ended"]).alias("ended")).alias("carry"),
                F.struct((e["order"] == 1).alias("proposed"), (carry["covered"] > e["start"]).alias("taken"), known.alias("number"),
                         F.exists(same, lambda b: b["start"] < e["start"]).alias("cut")).alias("out"))

        begun = F.from_json(F.lit('{"covered":0,"ended":[]}'), "struct<covered:int,ended:array<struct<start:int,end:int,kind:string>>>")
        return _let(events, lambda events: F.filter(F.arrays_zip(
            events["span"].alias("span"), _scan(events, begun, step, "struct<proposed:boolean,taken:boolean,number:boolean,cut:boolean>")
            .alias("lies")), lambda e: e["lies"]["proposed"]))

    return F.when(text.rlike("[0-9]"), _let(_proposals(text), compare))


def _features(span: Column) -> dict[str, Column]:
    """Format and context of a proposed number; nothing tells of a plus sign."""
    match = span["match"]
    count = lambda c: (F.length(match) - F.length(F.translate(match, c, ""))).cast("double")
    return {
        "digits": F.length(_digits(match)).cast("double"), "length": F.length(match).cast("double"),
        "groups": F.size(F.split(match, "[^0-9]+")).cast("double"), "dots": count("."), "dashes": count("-"),
        "spaces": count(" "), "brackets": count("("), "card": span["card"].cast("double"), "ip": span["ip"].cast("double"),
        "last_group": F.length(F.regexp_extract(match, "[0-9]+$", 0)).cast("double"),
        "named": span["before"].rlike(CONTEXT).cast("double"),
        "inside": (span["before"].rlike(r"[\p{L}0-9_]$") | span["after"].rlike(r"[\p{L}0-9_]")).cast("double"),
    }


class NumberJudge(NamedTuple):
    """Trees as nested (feature, threshold, low branch, high branch) or leaf values, and the least
    score at which a proposal counts as a card or phone number."""

    trees: list
    least: float

    def score(self, span: Column) -> Column:
        def value(node, features: Column) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, low, high = node
            return F.when(F.get(features, F.lit(feature)) <= threshold, value(low, features)).otherwise(value(high, features))

        return _let(F.array(*_features(span).values()),
                    lambda features: sum((value(tree, features) for tree in self.trees), F.lit(0.0)))


def train_number_judge(documents: DataFrame, most_rows: int = 20_000) -> NumberJudge | None:
    """Fit the trees on about ``most_rows`` texts, drawn by a hash, and set the score from which at
    least ``PRECISION`` of the proposals in a part kept aside are known numbers.  Proposals that may be
    numbers though the strict rules lose them teach nothing.  Returns None where the texts hold no
    known numbers or nothing else, or no score is precise enough."""
    texts = documents.select(F.col("text").cast("string")).where("text is not null")
    share = most_rows / max(1, texts.count())
    spans = (texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
             .select(F.explode(_compared(F.col("text"), _base(F.col("text")))).alias("each")))
    span, lies = F.col("each.span"), F.col("each.lies")
    # A known number without its first groups may be one too, such as a phone number without its country code.
    doubtful = lies["cut"] | (_certain(span) & ~lies["taken"])
    names = list(_features(span))
    # Formats are a few small numbers, so there are far fewer of them than proposals.
    formats = (spans.where(lies["number"] | ~doubtful).select(
        (F.pmod(F.xxhash64(span), F.lit(4)) == 0).cast("double").alias("aside"), lies["number"].cast("double").alias("label"),
        *(c.alias(n) for n, c in _features(span).items()))
        .groupBy("aside", "label", *names).agg(F.count("*").cast("double").alias("n")).toArrow())
    table = np.column_stack([c.to_numpy() for c in formats.columns])
    table = table[np.lexsort(table.T)]  # the same trees in every run
    aside, label, rows, count = table[:, 0] == 1, table[:, 1], table[:, 2:-1], table[:, -1]
    if len(np.unique(table[:, :2], axis=0)) < 4:
        return None
    trees = fit_trees(rows[~aside], label[~aside], count[~aside])
    score = np.round(sum(_values(tree, rows[aside]) for tree in trees), 2)
    least = None
    for value in np.unique(score)[::-1]:
        passed = score >= value
        if count[aside][passed] @ label[aside][passed] >= PRECISION * count[aside][passed].sum():
            least = float(value) - 0.005
    return None if least is None else NumberJudge(trees, least)


def fit_trees(rows: np.ndarray, label: np.ndarray, count: np.ndarray) -> list:
    """Gradient-boosted trees for log loss, as in ``NumberJudge``.  Each row of features stands for
    ``count`` equal ones with this ``label`` (0 or 1)."""
    cuts = [_cuts(column, count) for column in rows.T]
    bins = [np.searchsorted(c, column) for c, column in zip(cuts, rows.T)]
    truth, score, trees = 2 * label - 1, np.zeros(len(rows)), []

    def grow(here: np.ndarray, target: np.ndarray, weight: float, depth: int):
        n, total = count[here].sum(), count[here] @ target[here]
        most, best = 1e-9 * n, None
        for k, c in enumerate(cuts if depth else []):
            low, low_total = (np.cumsum(np.bincount(bins[k][here], w[here], len(c) + 1))[:-1] for w in (count, count * target))
            gain = np.where((low > 0) & (low < n), low_total ** 2 / np.maximum(low, 1)
                            + (total - low_total) ** 2 / np.maximum(n - low, 1) - total ** 2 / n, 0)
            if len(c) and gain.max() > most * (1 + 1e-9):
                most, best = gain.max(), (k, int(gain.argmax()))
        if best is None:
            return float(total / n * weight)
        k, cut = best
        low = bins[k][here] <= cut
        return k, float(cuts[k][cut]), grow(here[low], target, weight, depth - 1), grow(here[~low], target, weight, depth - 1)

    for turn in range(TREES):
        target = 4 * truth / (1 + np.exp(2 * truth * score)) if turn else truth
        trees.append(grow(np.arange(len(rows)), target, RATE if turn else 1.0, DEPTH))
        score = score + _values(trees[-1], rows)
    return trees


def _cuts(column: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Thresholds between the values of a feature: all, or those that part the rows most evenly."""
    values, place = np.unique(column, return_inverse=True)
    between = (values[1:] + values[:-1]) / 2
    if len(between) <= MOST_CUTS:
        return between
    below = np.cumsum(np.bincount(place, count))
    share, chosen = below[-1] / (MOST_CUTS + 1), []
    for k, cut in enumerate(between):
        target = share * (len(chosen) + 1)
        if abs(below[k] - target) < abs(below[k + 1] - target):
            chosen.append(cut)
    return np.array(chosen)


def _values(tree, rows: np.ndarray) -> np.ndarray:
    """What a tree gives for each row."""
    if isinstance(tree, float):
        return np.full(len(rows), tree)
    feature, threshold, low, high = tree
    return np.where(rows[:, feature] <= threshold, _values(low, rows), _values(high, rows))


def _base(text: Column) -> Column:
    """What the strict rules find, ordered by start and kind."""
    return F.sort_array(F.concat(*(F.transform(F.coalesce(_strict(text, kind), F.array()), lambda s: _named(s, F.lit(kind)))
                                   for kind in PATTERNS)))


def _named(span: Column, kind: Column) -> Column:
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), kind).cast("int") - 1
    return F.struct(span["start"].alias("start"), order.alias("kind_order"), span["end"].alias("end"), kind.alias("kind"))


def _certain(span: Column) -> Column:
    """Whether a proposal meets a strict rule by itself, apart from its neighbours."""
    return span["ip"] | (span["card"] & span["match"].rlike(CARD_FORM)) | (span["plus"] & _valid("phone", span["match"]))


def _more(text: Column, base: Column, judge: NumberJudge | None) -> Column:
    """Numbers outside the strict spans: of the proposals that the judge accepts, those without overlap
    that cover the most digits, and of equal choices the one with the best scores."""
    def weighed(each: Column) -> Column:
        span = each["span"]
        phone = span["plus"] & _valid("phone", span["match"])
        return _let(judge.score(span) if judge else F.lit(0.0), lambda score: F.struct(
            (score >= judge.least if judge else _certain(span)).alias("wanted"), span["start"].alias("start"), span["end"].alias("end"),
            F.when(span["ip"], "ip").when(span["card"] & ~phone, "card").otherwise("phone").alias("kind"),
            (100 * F.length(_digits(span["match"])) + score).alias("weight")))

    def step(best: Column, s: Column) -> Column:
        # The best choices up to some ends; a proposal can follow one that ends at most MOST_GROUPS groups back.
        last = F.element_at(best, -1)
        return _let(F.element_at(F.filter(best, lambda d: d["end"] <= s["start"]), -1), lambda before: _let(
            before["weight"] + s["weight"], lambda weight: F.struct(
                F.when(weight <= last["weight"], best).otherwise(F.concat(
                    F.slice(best, F.greatest(F.lit(1), F.size(best) - MOST_GROUPS ** 2), F.lit(MOST_GROUPS ** 2 + 1)),
                    F.array(F.struct(s["end"].alias("end"), weight.alias("weight"), (last["number"] + 1).alias("number"))))).alias("carry"),
                F.struct(F.when(weight > last["weight"], last["number"] + 1).alias("number"), before["number"].alias("before"),
                         s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")).alias("out"))))

    def back(wanted: Column, s: Column) -> Column:
        # From the last choice on, each names the one before it; 0 stands for the start of the text.
        chosen = F.coalesce((wanted < 0) | (s["number"] == wanted), F.lit(False))
        return F.struct(F.when(chosen, s["before"]).otherwise(wanted).alias("carry"), F.when(
            chosen, F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("out"))

    span = "struct<start:int,end:int,kind:string>"
    free = F.filter(_compared(text, base), lambda e: ~e["lies"]["taken"])
    wanted = F.filter(F.transform(free, weighed), lambda s: s["wanted"])
    begun = F.from_json(F.lit('[{"end":0,"weight":0.0,"number":0}]'), "array<struct<end:int,weight:double,number:int>>")
    choices = _scan(wanted, begun, step, "struct<number:int,before:int,start:int,end:int,kind:string>")
    kept = _scan(F.reverse(F.filter(choices, lambda s: s["number"].isNotNull())), F.lit(-1), back, span)
    return F.coalesce(F.transform(F.filter(kept, lambda s: s.isNotNull()), lambda s: _named(s, s["kind"])), F.array())


def find_personal_data(documents: DataFrame, judge: NumberJudge | None = None) -> DataFrame:
    """All personal data of every whole text, a row for each input row.

    Reads ``doc_id`` and ``text`` and ignores other columns.  Returns ``doc_id``, ``base`` (what the
    strict rules find) and ``spans`` (those and the card and phone numbers outside them): arrays of
    ``start``, ``kind_order``, ``end`` and ``kind``, ordered by start and kind, in characters with an
    exclusive end.  A null text is empty.  Without a judge, only numbers that meet a strict rule by
    themselves are added."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = documents.select("doc_id", text.alias("text")).select("doc_id", "text", _base(F.col("text")).alias("base"))
    return found.select("doc_id", "base", F.sort_array(F.concat(
        "base", _more(F.col("text"), F.col("base"), judge))).alias("spans"))


def redact(documents: DataFrame, judge: NumberJudge | None = None) -> DataFrame:
    """The documents with each piece of personal data in ``text`` replaced by its kind, such as
    ``[email]``: the spans of ``find_personal_data``, those that overlap as one, named after the longest.
    All other columns stay as they are; a null text stays null."""
    def merge(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        longer = s["end"] - s["start"] > last["length"]
        return F.when(s["start"] < last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"),
            F.when(longer, s["kind"]).otherwise(last["kind"]).alias("kind"),
            F.greatest(last["length"], s["end"] - s["start"]).alias("length"))))).otherwise(F.concat(done, F.array(F.struct(
                s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
                (s["end"] - s["start"]).alias("length")))))

    # The first entry is empty and stands for the start of the text.
    begun = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("kind"), F.lit(0).alias("length")))
    replaced = F.array_join(F.transform("merged", lambda s, k: F.concat(
        F.when(k == 0, "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]"))),
        F.substring("text", s["end"] + 1, F.coalesce(F.get("merged", k + 1)["start"], F.length("text")) - s["end"]))), "")
    # One step after the other: Spark would not resolve all as a single expression.
    steps = (documents.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
             .withColumn("base", _base(F.coalesce("text", F.lit(""))))
             .withColumn("more", _more(F.coalesce("text", F.lit("")), F.col("base"), judge))
             .withColumn("merged", F.aggregate(F.sort_array(F.concat("base", "more")), begun, merge))
             .withColumn("text", F.when(F.size("merged") == 1, F.col("text")).otherwise(replaced)))
    return steps.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))
