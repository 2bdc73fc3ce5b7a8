"""Matching free-text department names to existing departments.

Incoming names (from landing department files and staged department rows) are matched
to the stored departments despite letter case, accents, punctuation and small spelling
differences:

1. Names are normalised: lower case, Latin accents folded to their base letters,
   ``&`` read as "and", and anything but letters and digits turned into single spaces.
2. Equal normalised names match, directly or once common department words in Spanish, French
   and German are replaced by their English equivalents (``GLOSSARY``): method "exact".
3. Names left over match if one letter was left out, added or mistaken: method "typo". Both sides
   are indexed by their spellings with one letter left out, so a name meets only those stored
   names that share such a spelling, never all that have common letters.

Words outside the glossary are not translated, and names of up to three letters need be equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accented Latin letters grouped by the base letter they fold to.
ACCENT_FOLDS = {
    "a": "àáâãäåāăą", "c": "çćč", "d": "ď", "e": "èéêëēėęě", "i": "ìíîïīįı", "l": "ľł", "n": "ñńň",
    "o": "òóôõöøōő", "r": "ŕř", "s": "śšş", "t": "ť", "u": "ùúûüūůűų", "y": "ýÿ", "z": "źżž",
}
ACCENTED = "".join(ACCENT_FOLDS.values())
FOLDED = "".join(base * len(letters) for base, letters in ACCENT_FOLDS.items())

# Department words in Spanish, French and German (accents folded) and their English
# equivalents, applied word by word.
GLOSSARY = {
    "ventas": "sales", "venta": "sales", "ventes": "sales", "vertrieb": "sales", "verkauf": "sales",
    "atencion": "service", "servicio": "service", "servicios": "services", "kundendienst": "customer service",
    "cliente": "customer", "clientes": "customers", "clientele": "customers", "kunden": "customers",
    "investigacion": "research", "recherche": "research", "forschung": "research",
    "desarrollo": "development", "developpement": "development", "entwicklung": "development",
    "finanzas": "finance", "finances": "finance", "finanzen": "finance",
    "contabilidad": "accounting", "comptabilite": "accounting", "buchhaltung": "accounting",
    "recursos": "resources", "ressources": "resources", "humanos": "human", "humaines": "human",
    "personalwesen": "human resources",
    "mercadotecnia": "marketing", "mercadeo": "marketing",
    "logistica": "logistics", "logistique": "logistics", "logistik": "logistics",
    "compras": "procurement", "achats": "procurement", "einkauf": "procurement",
    "juridico": "legal", "juridique": "legal", "rechtsabteilung": "legal",
    "cumplimiento": "compliance", "conformite": "compliance",
    "seguridad": "security", "securite": "security", "sicherheit": "security",
    "calidad": "quality", "qualite": "quality", "qualitat": "quality", "aseguramiento": "assurance",
    "ingenieria": "engineering", "ingenierie": "engineering",
    "operaciones": "operations", "exploitation": "operations", "betrieb": "operations",
    "soporte": "support", "soutien": "support", "unterstutzung": "support",
    "comunicacion": "communications", "comunicaciones": "communications", "kommunikation": "communications",
    "offentlichkeitsarbeit": "public relations", "relaciones": "relations", "publicas": "public",
    "formacion": "training", "formation": "training", "schulung": "training",
    "instalaciones": "facilities", "diseno": "design", "plataforma": "platform", "datos": "data", "donnees": "data",
    "norte": "north", "nord": "north", "sur": "south", "sud": "south", "este": "east", "est": "east",
    "oeste": "west", "ouest": "west",
    "y": "and", "et": "and", "und": "and",
}


# Shortest name in which a wrong letter is still a typo.
LEAST_LETTERS = 4


def normalised_name(name: Column) -> Column:
    """The name's words in lower case without accents and signs."""
    # Capitals of these letters do not lead back to them.
    lower = F.replace(F.replace(F.lower(name), F.lit("ß"), F.lit("ss")), F.lit("ς"), F.lit("σ"))
    folded = F.translate(F.regexp_replace(lower, r"\p{M}", ""), ACCENTED, FOLDED)
    return F.trim(F.regexp_replace(F.regexp_replace(folded, "&", " and "), r"[^\p{L}\p{N}]+", " "))


def in_english(normalised: Column) -> Column:
    """A normalised name with its glossary words replaced."""
    glossary = F.create_map(*[F.lit(x) for pair in GLOSSARY.items() for x in pair])
    words = F.transform(F.split(normalised, " "), lambda w: F.coalesce(F.element_at(glossary, w), w))
    return F.array_join(words, " ")


def spellings(normalised: Column) -> Column:
    """Hashes of the name and of the name with each letter left out."""
    places = F.sequence(F.lit(1), F.greatest(F.length(normalised), F.lit(1)))
    shorter = F.transform(places, lambda i: F.xxhash64(
        F.concat(F.substring(normalised, F.lit(1), i - 1), F.substring(normalised, i + 1, F.length(normalised)))))
    return F.array_distinct(F.array_append(shorter, F.xxhash64(normalised)))


def match_department_names(incoming: DataFrame, departments: DataFrame) -> DataFrame:
    """The stored department that every distinct incoming ``(source, name)`` means.

    Equal matches come before translated ones and those before typos; among equals the smallest
    id wins. Names without a match have method "none"; NULL names are left out."""
    named = (incoming.filter(F.col("name").isNotNull()).select("source", "name").distinct()
             .withColumn("norm", normalised_name(F.col("name"))))
    # Spellings that several departments share are one, under the smallest id.
    stored = (departments.select("id", "department", normalised_name(F.col("department")).alias("norm"))
              .filter("norm <> ''").groupBy("norm").agg(F.min(F.struct("id", "department")).alias("found")))

    def found(candidates: DataFrame, method: str, score: Column) -> DataFrame:
        return candidates.select("source", "name", "norm", "found", score.alias("score"), F.lit(method).alias("method"))

    equal = found(named.join(stored, "norm"), "exact", F.lit(1.0))
    english = stored.groupBy(in_english(F.col("norm")).alias("english")).agg(F.min("found").alias("found"))
    translated = found(_without(named, equal).withColumn("english", in_english(F.col("norm"))).join(english, "english"),
                       "exact", F.lit(1.0))
    exact = equal.unionByName(translated)

    long = F.length("norm") >= LEAST_LETTERS
    left = _without(named, exact).filter(long).withColumn("spelling", F.explode(spellings(F.col("norm"))))
    index = stored.filter(long).select(F.col("norm").alias("stored_norm"), "found", F.explode(spellings(F.col("norm"))).alias("spelling"))
    wrong = F.levenshtein("norm", "stored_norm", 2)
    similar = (left.join(index, "spelling").withColumn("wrong", wrong).filter(F.col("wrong").between(0, 2))
               .groupBy("source", "name", "norm").agg(F.min(F.struct("wrong", "found")).alias("best")))
    typos = found(similar.withColumn("found", F.col("best.found")), "typo",
                  1 - F.col("best.wrong") / F.length("norm"))
    matched = exact.unionByName(typos)
    return (named.join(matched.drop("norm"), ["source", "name"], "left")
            .select("source", F.col("name").alias("incoming_name"), F.col("found.id").alias("department_id"),
                    "found.department", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"),
                    F.coalesce("method", F.lit("none")).alias("method"), F.col("found").isNotNull().alias("matched")))


def _without(names: DataFrame, matched: DataFrame) -> DataFrame:
    return names.join(matched.select("source", "name"), ["source", "name"], "left_anti")


def accuracy(pairs: DataFrame) -> DataFrame:
    """The share of right matches of each kind of labelled pairs (``kind``, ``correct``)."""
    return pairs.groupBy("kind").agg(F.count(F.lit(1)).alias("pairs"), F.avg(F.col("correct").cast("int")).alias("right"))
