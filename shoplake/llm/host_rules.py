"""Quality rules that are stricter with documents from hosts that often break them.

Each document is measured on its own. The share of documents that break a rule
is then taken per host and shrunk towards the share over all hosts by a beta
prior fitted to the hosts (so that a host with three documents is not judged
by three documents). A document is rejected if it breaks a rule's outer limit,
or its inner limit while its host breaks the rule too often. A document within
all inner limits stays whatever its host does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import WHITE_SPACE, bind, words
from shoplake.session import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Measure -> (inner limit, outer limit).
LIMITS = {"symbols_per_word": (0.1, 0.3), "repeated_line_share": (0.4, 0.7)}
#: The share of a host's documents beyond an inner limit from which that limit binds.
MAX_HOST_RATE = 0.2
#: Hosts up to which their rates are sent to all tasks, some megabytes.
BROADCAST_HOSTS = 50_000

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more in ``tokens``."""
    windows = F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)),
    )

    def covered(found: Column) -> Column:
        """``found``: windows with their places, equal ones side by side."""
        places = F.filter(
            F.transform(
                found,
                lambda x, k: F.when(
                    F.coalesce(F.get(found, k - 1)["window"] == x["window"], F.lit(False))
                    | F.coalesce(F.get(found, k + 1)["window"] == x["window"], F.lit(False)),
                    x["place"],
                ),
            ),
            lambda p: p.isNotNull(),
        )
        return bind(
            places,
            lambda p: F.size(
                F.array_distinct(
                    F.concat(p, F.transform(p, lambda x: x + 1), F.transform(p, lambda x: x + 2))
                )
            ),
        )

    return bind(
        windows,
        lambda ws: F.when(F.size(F.array_distinct(ws)) == F.size(ws), 0).otherwise(
            bind(
                F.sort_array(
                    F.transform(ws, lambda w, i: F.struct(w.alias("window"), i.alias("place")))
                ),
                covered,
            )
        ),
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures``: the counts in MEASURES and ``n_lines``.

    A NULL text counts as empty. ``n_lines`` are the lines with a word.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(
        F.split(whole, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != F.lit("")
    )
    counted = bind(
        words(whole),
        lambda ws: F.struct(
            F.size(ws).cast("long").alias("n_words"),
            repeated_words(ws).cast("long").alias("n_repeat_words"),
        ),
    )
    by_line = bind(
        lines,
        lambda ls: F.struct(
            F.size(ls).cast("long").alias("n_lines"),
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        ),
    )
    return docs.withColumn(
        "measures",
        F.struct(
            counted.alias("of_words"),
            by_line.alias("of_lines"),
            F.length(F.translate(whole, WHITE_SPACE, "")).cast("long").alias("word_chars"),
            (F.length(whole) - F.length(F.translate(whole, SYMBOLS, "")))
            .cast("long")
            .alias("n_symbols"),
        ),
    ).withColumn(
        "measures",
        F.struct(
            F.col("measures.of_words.n_words"),
            F.col("measures.word_chars"),
            F.col("measures.n_symbols"),
            F.col("measures.of_lines.n_dup_lines"),
            F.col("measures.of_words.n_repeat_words"),
            F.col("measures.of_lines.n_lines"),
        ),
    )


def _levels(m: str) -> dict[str, Column]:
    """The measures that LIMITS bounds, each as a share."""
    return {
        "symbols_per_word": F.col(f"{m}.n_symbols") / F.greatest(F.col(f"{m}.n_words"), F.lit(1)),
        "repeated_line_share": F.col(f"{m}.n_dup_lines")
        / F.greatest(F.col(f"{m}.n_lines"), F.lit(1)),
    }


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Per host, the shrunken share of documents beyond each inner limit (``rate_<measure>``).

    The beta prior has the mean of all documents and the strength that explains how much hosts
    differ beyond what chance makes of their few documents; where nothing is left, all get the
    common share.
    """
    levels = _levels("measures")
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n"),
        *[
            F.count(F.when(levels[name] > inner, 1)).alias(name)
            for name, (inner, _) in LIMITS.items()
        ],
    )
    moments = hosts.agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("n_2"),
        *[F.sum(name).alias(name) for name in LIMITS],
        *[F.sum(F.col(name) * F.col(name) / F.col("n")).alias(f"{name}_2") for name in LIMITS],
    ).first()
    n = moments["n"] or 1
    # Alike hosts would still spread by their binomial variance, all but one of them freely.
    free = (moments["hosts"] or 1) - 1
    weight = n - (moments["n_2"] or 0) / n - free
    rates = []
    for name in LIMITS:
        mean = (moments[name] or 0) / n
        noise = mean * (1 - mean)
        spread = (moments[f"{name}_2"] or 0) - n * mean * mean - free * noise
        if weight <= 1e-9 * n or spread <= 1e-9 * n:
            rates.append(F.lit(mean).alias(f"rate_{name}"))
            continue
        strength = max(noise * weight / spread - 1, 0.0)
        rates.append(
            ((F.col(name) + strength * mean) / (F.col("n") + strength)).alias(f"rate_{name}")
        )
    found = hosts.select("host", *rates)
    # The size is known here: few hosts go to the documents, and documents are not shuffled by host.
    return F.broadcast(found) if (moments["hosts"] or 0) <= BROADCAST_HOSTS else found


def judge_documents(
    docs: DataFrame, keep: list[str], host: str = "source", text: str = "text"
) -> DataFrame:
    """The columns ``keep`` of every document, its MEASURES, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated windows. ``kept`` is
    the verdict of all rules. Every input row gives one row, repeated rows included; a NULL host
    is a host of its own; a NULL text is empty and so rejected. Columns of ``docs`` outside
    ``keep`` are ignored, and so may have any name.
    """
    own = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.col(f"`{host}`").alias("host"),
        F.col(f"`{text}`").alias("text"),
    )
    measured = materialize(measure(own).drop("text"), "quality-measures")
    rates = host_rates(measured, "host").withColumnRenamed("host", "rated_host")
    short = F.col("measures.n_words") < MIN_WORDS
    repetitive = (
        100 * F.col("measures.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("measures.n_words")
    )
    broken = F.lit(False)
    for name, level in _levels("measures").items():
        inner, outer = LIMITS[name]
        broken = broken | (level > outer) | ((level > inner) & (F.col(f"rate_{name}") > MAX_HOST_RATE))
    return measured.join(rates, F.col("host").eqNullSafe(F.col("rated_host")), "left").select(
        "row.*",
        *[F.col(f"measures.{m}") for m in MEASURES],
        (short | repetitive).alias("base_failed"),
        (~(short | repetitive | broken)).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that all rules keep, with the columns of ``docs``."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), host, text)
    return judge_documents(row, ["row"], host, text).where("kept").select("row.*")
