"""Recovery of speaker roles in chat transcripts, and canonical rendering of their turns.

A hidden Markov model reads a conversation turn by turn. Its states are the roles. What it
sees of a turn is a speaker marker (the role given with the turn or one at the start of its
text, such as ``User:``), whether the turn opens the conversation, its length, its number of
lines and whether it ends in a question. Chances are counted from the turns whose role is
given; markers may be missing or wrong. The Viterbi path gives each turn its role.

A conversation is decoded in stretches of ``STRETCH`` turns, however long it is. First each
stretch yields its best score from any role to any other; these small tables, put together in
order, fix the roles at the stretches' ends; then each stretch is decoded between them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# Other names of the roles, in role columns and before a colon at the start of a text.
MARKERS = {"system": "system", "developer": "system", "user": "user", "human": "user", "customer": "user",
           "question": "user", "q": "user", "assistant": "assistant", "ai": "assistant", "bot": "assistant",
           "gpt": "assistant", "model": "assistant", "answer": "assistant", "a": "assistant"}
# How far a marker is trusted.
MARKER_TRUST = 0.98
STRETCH = 1000
MARKER_PATTERN = r"(?i)^\s*[\[<#*]*\s*(" + "|".join(sorted(MARKERS, key=len, reverse=True)) + r")\s*[\]>*]*\s*:\s*"
# Log-chance of what can't be.
NEVER = -1e9


def _role_number(name: Column) -> Column:
    """0 to 2 for a marker's role, NULL for anything else."""
    number = F.lit(None).cast("int")
    for i, role in enumerate(ROLES):
        names = [marker for marker, of in MARKERS.items() if of == role]
        number = F.when(F.lower(F.trim(name)).isin(names), i).otherwise(number)
    return number


def features(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``text`` without its marker, ``given``, the marker's role, and
    ``look``, a number for what else the turn looks like. Repeated rows count once."""
    text = F.coalesce("text", F.lit(""))
    said = F.regexp_extract(text, MARKER_PATTERN, 1)
    body = F.regexp_replace(text, MARKER_PATTERN, "")
    length = F.least(F.floor(F.log2(F.length(body) + 1) / 2), F.lit(7))
    lines = F.least(F.size(F.split(body, "\n")) - 1, F.lit(2))
    look = length * 6 + lines * 2 + F.rtrim(body).endswith("?").cast("int")
    return turns.select("conv_id", "turn", "role", "text").distinct().select(
        "conv_id", "turn", body.alias("text"), F.coalesce(_role_number(F.col("role")), _role_number(said)).alias("given"),
        look.cast("int").alias("look"))


def _order() -> Window:
    return Window.partitionBy("conv_id", "stretch").orderBy(F.asc_nulls_first("turn"), "text", "given")


def fit(turns: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-chances of the first role, of the next role and of each look, with one added to every
    count. At most a few hundred counts reach the driver."""
    pairs = turns.withColumn("before", F.lag("given").over(_order())).withColumn("first", F.row_number().over(_order()) == 1)
    opens = (F.col("first") & (F.col("stretch") == 0)).alias("opens")
    counts = pairs.where("given IS NOT NULL").groupBy("given", "before", opens, "look").count().collect()
    start, step, look = np.ones(3), np.ones((3, 3)), np.ones((3, 48))
    for row in counts:
        look[row["given"], row["look"]] += row["count"]
        if row["opens"]:
            start[row["given"]] += row["count"]
        elif row["before"] is not None:
            step[row["before"], row["given"]] += row["count"]
    return tuple(np.log(x / x.sum(axis=-1, keepdims=True)) for x in (start, step, look))


def _seen(part: pd.DataFrame, look: np.ndarray) -> np.ndarray:
    """Log-chances of what is seen of each turn, by role."""
    seen = look[:, part["look"].to_numpy()].T.copy()
    given = part["given"].to_numpy(dtype=float, na_value=np.nan)
    marked = np.flatnonzero(~np.isnan(given))
    chances = np.full((len(marked), 3), np.log((1 - MARKER_TRUST) / 2))
    chances[np.arange(len(marked)), given[marked].astype(int)] = np.log(MARKER_TRUST)
    seen[marked] += chances
    return seen


def _sorted(part: pd.DataFrame) -> pd.DataFrame:
    return part.sort_values(["turn", "text", "given"], na_position="first", kind="stable")


def recover_roles(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``given`` (the marker's role or NULL), ``role`` (the recovered one)
    and ``text`` without its marker.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, any of which may be NULL: turns
    without a conversation form one, turns without a number come first, and turns of one
    number follow each other by text."""
    place = F.coalesce("turn", F.lit(0))
    turns = features(turns).withColumn("stretch", F.floor(place / STRETCH))
    opening = turns.groupBy("conv_id").agg(F.min("stretch").alias("opening"))
    turns = (turns.join(opening, turns["conv_id"].eqNullSafe(opening["conv_id"])).drop(opening["conv_id"])
             .withColumn("stretch", F.col("stretch") - F.col("opening")).drop("opening"))
    start, step, look = fit(turns)

    def reach(part: pd.DataFrame) -> pd.DataFrame:
        """Best scores of a stretch from each role before it to each role at its end."""
        seen = _seen(_sorted(part), look)
        best = (np.tile(start, (3, 1)) if part["stretch"].iloc[0] == 0 else step) + seen[0]
        for now in seen[1:]:
            best = (best[:, :, None] + step[None]).max(axis=1) + now
        return pd.DataFrame({"conv_id": part["conv_id"].iloc[:1], "stretch": part["stretch"].iloc[:1], "best": [best.ravel().tolist()]})

    def ends(part: pd.DataFrame) -> pd.DataFrame:
        """The roles at the stretches' ends on the best path of the whole conversation."""
        part = part.sort_values("stretch")
        score, back = np.array([0.0, NEVER, NEVER]), []
        for table in part["best"]:
            ways = score[:, None] + np.asarray(table).reshape(3, 3)
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0)
        roles = [int(score.argmax())]
        for table in back[::-1]:
            roles.append(int(table[roles[-1]]))
        roles.reverse()
        return pd.DataFrame({"conv_id": part["conv_id"], "stretch": part["stretch"], "enter": roles[:-1], "leave": roles[1:]})

    def decode(part: pd.DataFrame) -> pd.DataFrame:
        part = _sorted(part)
        seen = _seen(part, look)
        score = (start if part["stretch"].iloc[0] == 0 else step[part["enter"].iloc[0]]) + seen[0]
        back = []
        for now in seen[1:]:
            ways = score[:, None] + step
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + now
        path = [int(part["leave"].iloc[0])]
        for table in back[::-1]:
            path.append(int(table[path[-1]]))
        return part[["conv_id", "turn", "given", "text"]].assign(found=path[::-1])

    key = "conv_id BIGINT, stretch BIGINT"
    bounds = (turns.groupBy("conv_id", "stretch").applyInPandas(reach, f"{key}, best ARRAY<DOUBLE>")
              .groupBy("conv_id").applyInPandas(ends, f"{key}, enter INT, leave INT"))
    bounds = bounds.withColumnsRenamed({"conv_id": "conv", "stretch": "part"})
    decoded = (turns.join(bounds, turns["conv_id"].eqNullSafe(bounds["conv"]) & (turns["stretch"] == bounds["part"]))
               .select("conv_id", "turn", "text", "given", "look", "stretch", "enter", "leave")
               .groupBy("conv_id", "stretch").applyInPandas(decode, "conv_id BIGINT, turn BIGINT, given INT, text STRING, found INT"))
    names = F.array(*map(F.lit, ROLES))
    return decoded.select("conv_id", "turn", F.get(names, "given").alias("given"), F.get(names, "found").alias("role"), "text")


def render(turns: DataFrame) -> DataFrame:
    """``turns`` with each turn's canonical form in column ``rendered``: a line with the role,
    the trimmed text and an end mark. In the order of their turns they form the conversation."""
    return turns.withColumn("rendered", F.concat(
        F.lit("<|"), "role", F.lit("|>\n"), F.regexp_replace("text", r"^\s+|\s+$", ""), F.lit("\n<|end|>\n")))
