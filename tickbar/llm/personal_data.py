"""Personal data in texts: fixed patterns, and weak supervision for what they miss.

Four patterns give the base spans: e-mail and IP addresses, payment cards and
international phone numbers.  Wider patterns give further candidates: cards that
stand beside another number, phone numbers without a country code, spelled-out
addresses and credentials.  Three labelers vote on every candidate, or abstain:
its form, lists of known prefixes, endings and words, and the word before it.
Expectation-maximisation estimates how reliable each labeler is from their
agreement alone.  The labels it infers train a classifier per kind on the shape of
a span and what stands before it, and candidates that the classifier accepts become
spans as well.

All texts are searched with Spark's own functions.  Only counts of vote
patterns, a few thousand at most, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.tables import read_table, saved

#: Kinds of base spans in their order, with their patterns.  Possessive runs and
#: the look-behind only keep long texts linear; they match what the plain forms match.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Wider patterns whose matches the labelers judge.
CANDIDATES = {
    "digits": r"(?<![0-9])[0-9]{12,19}+(?![0-9])",
    "number": r"(?:\G|(?<![0-9]))\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}+(?![0-9])",
    "spelled": r"(?i)\b[a-z0-9._-]{1,64}+ ?[\[(]at[\])] ?[a-z0-9-]{1,64}+ ?(?:[\[(]dot[\])]|\.) ?[a-z]{2,10}\b",
    "secret": r"(?i)\b(?:token|secret|password|passwd|api[_-]?key)\b\s{0,3}+[=:]\s{0,3}+[\"']?+[A-Za-z0-9_+/-]{12,}+",
}
NAMES = {"digits": "card", "number": "phone", "spelled": "email", "secret": "secret"}
ORDER = [*BASE, "secret"]
#: Whether a text can hold a kind at all, cheaper to test than its pattern.
HINTS = {"email": "contains(text, '@')", "phone": "contains(text, '+')", "spelled": "text rlike '(?i)[(\\\\[]at[)\\\\]]'",
         "ip": "text rlike '[0-9][.][0-9]'", "card": "text rlike '[0-9][ -]?[0-9]'"}

_DIGITS = "regexp_replace(x.text, '[^0-9]', '')"
_LUHN = (
    f"aggregate(transform(split(reverse({_DIGITS}), ''), (d, i) -> if(i % 2 = 0, int(d), int(d) * 2 - if(d > '4', 9, 0))), "
    "0, (s, v) -> s + coalesce(v, 0)) % 10 = 0"
)
VALID = {
    "email": "true",
    "ip": r"x.text rlike '^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})([.]|$)){4}$'",
    "card": f"length({_DIGITS}) between 12 and 19 and {_LUHN}",
    "phone": f"length({_DIGITS}) between 9 and 15",
    "number": f"length({_DIGITS}) between 9 and 15",
}

#: Known prefixes, endings and words, in the four languages of the corpus.
LISTS = {
    # First digits of the large card issuers.
    "issuers": ["34", "35", "36", "37", "38", "4", "51", "52", "53", "54", "55", "60", "62", "64", "65"],
    "domains": ["com", "de", "edu", "es", "fr", "info", "net", "org"],
    # Parts of credentials that only stand for one.
    "samples": ["changeme", "example", "xxxx", "your"],
    # Words before personal numbers and addresses, and before other numbers.
    "cues": ["appel", "call", "card", "carte", "contact", "correo", "email", "fax", "handy", "karte", "kontakt", "mail",
             "mobile", "phone", "tarjeta", "tel", "telefon"],
    "references": ["id", "invoice", "isbn", "item", "no", "nr", "order", "part", "serial", "version"],
}
#: What the classifier sees of a span.
FEATURES = ["size", "parts", "valid", "lead", "cue"]


def _labelers(lists: Mapping[str, Sequence[str]]) -> dict[str, str]:
    """Votes on candidate ``x`` of a kind: 1 personal, 0 not, null no opinion."""
    words = {name: "|".join(values) for name, values in lists.items()}
    return {
        "form": f"""case when kind = 'digits' then int({_LUHN})
            when kind = 'secret' then int(x.text rlike '[0-9]' and x.text rlike '[A-Za-z]{{2}}')
            when kind = 'spelled' then 1
            when x.text rlike '[0-9][ )][ (]?[0-9]|[0-9]-[0-9]' and length({_DIGITS}) between 9 and 15 then 1
            else 0 end""",
        "lists": f"""case when kind = 'digits' then int(x.text rlike '^({words['issuers']})')
            when kind = 'secret' then int(lower(x.text) not rlike '{words['samples']}')
            when kind = 'spelled' then int(lower(x.text) rlike '({words['domains']})$')
            when {_DIGITS} rlike '^(00|0[1-9][0-9]|1[2-9])' then 1
            when {_DIGITS} rlike '^(19|20)[0-9]{{2}}(0[1-9]|1[0-2])' or x.text rlike '^[0-9]+([.][0-9]+)+$' then 0 end""",
        "context": f"""case when {_WORD_BEFORE} rlike '^({words['cues']})$' then 1
            when {_WORD_BEFORE} rlike '^({words['references']})$' then 0 end""",
    }


_WORD_BEFORE = "regexp_extract(lower(x.before), '([a-z]+)[^a-z]*$', 1)"


def _features(lists: Mapping[str, Sequence[str]]) -> dict[str, str]:
    """Shape of candidate ``x``, the kind of character before it, and the word before it if it is a listed one."""
    known = "|".join([*lists["cues"], *lists["references"]])
    return {
        "size": "int(least(length(x.text) div 4, 12))",
        "parts": "int(least(size(split(x.text, '[^A-Za-z0-9]+')), 6))",
        "valid": f"kind = 'digits' and {_LUHN}",
        "lead": r"""case when x.before rlike '[0-9]\\s*$' then 'digit' when x.before rlike '\\p{L}\\s*$' then 'letter'
            when x.before rlike '\\S\\s*$' then 'sign' else '' end""",
        "cue": f"if({_WORD_BEFORE} rlike '^({known})$', {_WORD_BEFORE}, '')",
    }


def _matches(df: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Add array ``kind`` of matches: start and end in code points, text, and 24 characters before."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    if kind in HINTS:
        found = F.when(F.expr(HINTS[kind]), found)
    df = df.withColumn("found", found)
    df = df.withColumn("gaps", F.when(F.size("found") > 0, F.split("text", pattern, -1)))
    # Lengths up to a match are added up in runs of 256 matches, then singly, so the work stays near
    # linear.  The one-element arrays name values that would otherwise be computed for each match again.
    total = "aggregate(slice({0}, {1}, {2}), 0, (s, v) -> s + v)"
    sizes = "transform(t.found, (m, i) -> length(t.gaps[i]) + length(m))"
    runs = f"transform(sequence(0, size(sizes) div 256), r -> {total.format('sizes', 'r * 256 + 1', 256)})"
    start = f"{total.format('runs', 1, 'i div 256')} + {total.format('sizes', 'i div 256 * 256 + 1', 'i % 256')}"
    match = f"named_struct('start', {start} + length(t.gaps[i]), 'text', m, 'before', right(t.gaps[i], 24))"
    placed = df.withColumn(kind, F.when(F.size("found") > 0, F.expr(
        f"""transform(array(struct(found, gaps)), t -> transform(array({sizes}), sizes -> transform(array({runs}), runs ->
        transform(t.found, (m, i) -> {match})))[0][0])[0]"""
    )))
    return placed.drop("found", "gaps")


def estimate_labels(votes: Mapping[tuple, int], rounds: int = 50) -> tuple[dict[tuple, float], list[list[float]]]:
    """Probability of "personal" for each combination of votes, and the labelers' reliability.

    ``votes`` counts how often each combination (1, 0 or None per labeler) came
    up.  The reliability of a labeler is its share of votes for "personal" among
    spans that are not personal, and among those that are.  Nothing but the
    labelers' agreement is known; they are taken to err independently.
    """
    labelers = len(next(iter(votes)))
    share = [[0.3, 0.7] for _ in range(labelers)]
    prior, total, belief = 0.5, sum(votes.values()), {}
    for _ in range(rounds):
        for combination in votes:
            odds = math.log(prior / (1 - prior))
            for (no, yes), vote in zip(share, combination):
                if vote is not None:
                    odds += math.log(yes / no) if vote else math.log((1 - yes) / (1 - no))
            belief[combination] = 1 / (1 + math.exp(-odds))
        prior = (1 + sum(belief[v] * n for v, n in votes.items())) / (2 + total)
        for k in range(labelers):
            for c, start in enumerate((0.3, 0.7)):
                weights = [((belief[v] if c else 1 - belief[v]) * n, v[k]) for v, n in votes.items() if v[k] is not None]
                share[k][c] = (10 * start + sum(w for w, vote in weights if vote)) / (10 + sum(w for w, _ in weights))
    return belief, share


def accepted_shapes(patterns: Sequence[tuple], belief: Mapping[tuple, float]) -> list[tuple]:
    """Features of spans of one kind that a classifier trained on the inferred labels accepts.

    ``patterns`` are (features, votes, count), and ``belief`` is that of
    ``estimate_labels``.  The classifier is naive Bayes.
    """
    seen, sums = defaultdict(lambda: [0.5, 0.5]), [1.0, 1.0]
    for features, vote, n in patterns:
        for c, weight in enumerate(((1 - belief[vote]) * n, belief[vote] * n)):
            sums[c] += weight
            for feature in enumerate(features):
                seen[feature][c] += weight

    def odds(features):
        ratios = (seen[f][1] / sums[1] / (seen[f][0] / sums[0]) for f in enumerate(features))
        return math.log(sums[1] / sums[0]) + sum(map(math.log, ratios))

    return sorted(f for f in {p[0] for p in patterns} if odds(f) > 0)


def find_personal_data(docs: DataFrame, lists: Mapping[str, Sequence[str]] = LISTS) -> DataFrame:
    """All spans of personal data in ``docs(doc_id, text)``, one row per row.

    ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` count the base spans, and
    ``base_sha256`` is the digest of their list.  ``spans`` lists all spans as
    ``kind:start:end`` (code points, end exclusive) by start and kind, joined by
    commas.  ``lists`` are the words and prefixes the labelers know, in the form
    of ``LISTS``.  Base spans always stay; an accepted candidate that overlaps one is
    dropped.  Null and empty texts have no spans; repeated rows repeat theirs.
    """
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in {**BASE, **CANDIDATES}.items():
        df = _matches(df, kind, pattern)
    span = "named_struct('start', x.start, 'place', {place}, 'end', x.start + length(x.text))"
    base = [
        F.expr(f"transform(filter(coalesce({kind}, array()), x -> {VALID[kind]}), x -> {span.format(place=n)})").alias(kind)
        for n, kind in enumerate(BASE)
    ]
    labelers = _labelers(lists)
    columns = ", ".join(f"'{name}', {value}" for name, value in {**_features(lists), **labelers}.items())
    judged = [
        F.expr(
            f"""transform(filter(coalesce({kind}, array()), x -> {VALID.get(kind, 'true')}), x -> named_struct('start', x.start, 'place', {ORDER.index(NAMES[kind])},
            'end', x.start + length(x.text), 'kind', '{kind}', {columns.replace("kind = '", f"'{kind}' = '")}))"""
        )
        for kind in CANDIDATES
    ]
    rows = saved(df.select("doc_id", *base, F.concat(*judged).alias("judged")), "personal-data")
    found = rows.select(F.explode("judged").alias("x")).groupBy(*[f"x.{c}" for c in ["kind", *FEATURES, *labelers]]).count()
    patterns, votes = defaultdict(list), defaultdict(int)
    for kind, *values, n in found.collect():
        features, vote = tuple(values[:len(FEATURES)]), tuple(values[len(FEATURES):])
        patterns[kind].append((features, vote, n))
        votes[vote] += n
    belief = estimate_labels(votes)[0] if votes else {}
    accepted = [(kind, *f) for kind in sorted(patterns) for f in accepted_shapes(patterns[kind], belief)]
    chosen = F.array(*[F.lit("/".join(map(str, a)).lower()) for a in accepted]).cast("array<string>")
    listed = f"array_sort(concat({', '.join(BASE)}))"
    text = "array_join(transform({spans}, x -> concat(element_at(array({names}), x.place + 1), ':', x.start, ':', x.end)), ',')"
    names = ", ".join(f"'{k}'" for k in ORDER)
    return (
        rows.withColumn("base", F.expr(listed)).withColumn("chosen", chosen)
        .withColumn("more", F.expr(
            """transform(filter(judged, x -> array_contains(chosen, concat_ws('/', x.kind, x.size, x.parts, x.valid, x.lead, x.cue))
            and not exists(base, b -> b.start < x.end and x.start < b.end)),
            x -> named_struct('start', x.start, 'place', x.place, 'end', x.end))"""
        ))
        .select(
            "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE],
            F.sha2(F.expr(text.format(spans="base", names=names)), 256).alias("base_sha256"),
            F.expr(text.format(spans="array_sort(concat(base, more))", names=names)).alias("spans"),
        )
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """``find_personal_data`` of the landed documents."""
    return find_personal_data(read_table(spark, folder, "documents"))
