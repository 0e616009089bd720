"""Private data replaced by keyed surrogates of the same kind and format.

A surrogate follows from a secret key and the entity alone, so one person or card is the
same stand-in in every document without any lookup. What could clash, two entities with one
surrogate or a surrogate that is some other entity of the corpus, is found by comparing all
distinct entities, and the few concerned draw again.

A name that a document once gives with a form of address is replaced wherever it stands in that
document, and a number is the same one however its digits are grouped.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.common import documents, sized, stored

MALE = ("Mr", "Sir", "Herr", "Monsieur", "Señor", "господин")
FEMALE = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Señora", "госпожа")

EMAIL = r"(?<![\p{L}\p{N}._%+\-])[\p{L}\p{N}._%+\-]++@[\p{L}\p{N}\-]+(?:\.[\p{L}\p{N}\-]+)+"
IP_ADDRESS = r"(?<![\p{L}\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)"
PHONE = r"\+\d{1,3}[ .\-]?\(?\d{1,4}\)?(?:[ .\-]?\d{2,4}){2,4}(?!\d)"
CARD = r"(?<![\p{L}\p{N}])(?:\d{4}[ \-]){3}\d{4}(?![\p{L}\p{N}])|(?<![\p{L}\p{N}])\d{13,19}(?![\p{L}\p{N}])"
SECRET = r"(?<=[=:] ?[\"']?)[0-9A-Fa-f]{16,128}(?![\p{L}\p{N}])"
#: Nine to twelve digits in groups, led by 0 or an area code, but no date.
NATIONAL_PHONE = (
    r"(?<![\p{L}\p{N}+.,/\-])(?!\d\d?[.\-/]\d\d?[.\-/](?:19|20)\d\d(?!\d))(?=(?:[ ()./\-]{0,3}\d){9,12}(?![ .\-]?\d))"
    r"(?:\(0?\d{2,5}\) ?\d{2,8}|0\d{1,5}[ ./\-]{1,3}\d{2,8}|0\d{8,11}|\d{3}[ .\-]\d{3}[ .\-]\d{4})(?:[ .\-]\d{2,4}){0,4}(?![\p{L}\p{N}])"
)
PARTICLES = "van|von|vom|zu|zum|zur|der|den|de|del|della|di|da|do|dos|das|du|la|le|el|al|bin|ibn|ter|ten|af|av"
#: One part of a name: Anna, McDonald, O'Brien, d'Arcy, Jean-Luc, or an initial before another part.
NAME = r"(?:(?:[dl]['’])?\p{Lu}[\p{L}\p{M}]+|\p{Lu}['’]\p{Lu}[\p{L}\p{M}]+|\p{Lu}\.(?= \p{Lu}))(?:['’]\p{Lu}[\p{L}\p{M}]+|-[\p{L}\p{M}]+)*"
PERSON = rf"(?<!\p{{L}})(?:{'|'.join(MALE + FEMALE)})\.?(?: (?:(?:{PARTICLES}) ){{0,3}}{NAME})+(?!\p{{L}})"
ENTITY = "|".join((EMAIL, IP_ADDRESS, PHONE, CARD, SECRET, PERSON, NATIONAL_PHONE))

#: A number written for people, and the start that its surrogate keeps: + and the country's code, or leading zeros.
NUMBER = r"^[+(]?\d[\d ()./\-]*$"
COUNTRY = r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|0{1,2}(?=\d{8,12}$))"

#: Session setting that holds the secret key.
KEY_SETTING = "spark.viewlens.surrogates.secret"

#: Syllables of invented names, and the endings that mark a given name's gender, by script.
SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "we", "zi", "lu"),
    "cyrillic": ("ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "же", "зи", "лу"),
}
ENDINGS = {"latin": {"male": "rd", "female": "na"}, "cyrillic": {"male": "р", "female": "на"}}


def is_person(entity: Column) -> Column:
    return entity.rlike(rf"^(?:{'|'.join(MALE + FEMALE)})\.? ")


def plain(entity: Column) -> Column:
    """The entity without what may differ between its spellings: letter case, and how digits are grouped."""
    number = entity.rlike(NUMBER) & ~entity.rlike(f"^{IP_ADDRESS}$")
    return F.when(number, F.regexp_replace(entity, r"[^+\d]", "")).otherwise(F.lower(entity))


def atoms(entity: Column) -> Column:
    """What keeps its identity: each name of a person with its role, else the whole entity.

    "Mr. Jon Doe" and "Mr. Doe" share the family name and so its surrogate. Particles belong to
    the name after them. Numbers are compared by their digits.
    """
    names = F.regexp_replace(F.regexp_replace(entity, r"^\S+ ", ""), rf"(?<!\S)({PARTICLES}) ", "$1_")
    names = F.split(F.lower(names), " ")
    gender = F.when(entity.rlike(rf"^(?:{'|'.join(MALE)})\.? "), "male:").otherwise("female:")
    family = F.concat(F.lit("family:"), F.element_at(names, -1))
    given = F.transform(F.slice(names, 1, F.size(names) - 1), lambda name: F.concat(gender, name))
    return F.when(is_person(entity), F.concat(given, F.array(family))).otherwise(F.array(plain(entity)))


def hex_digit(digest: Column, at: Column | int) -> Column:
    return F.substr(digest, F.lit(at) % 64 + 1 if isinstance(at, int) else at % 64 + 1, F.lit(1))


def number(digest: Column, start: int, length: int) -> Column:
    return F.conv(F.substring(digest, start, length), 16, 10).cast("int")


def same_shape(value: Column, digest: Column, letters: str = "abcdefabcdefabcd") -> Column:
    """Every digit and letter exchanged for another of its kind and case; the rest stays."""

    def exchange(c: Column, i: Column) -> Column:
        drawn = hex_digit(digest, i)
        letter = F.translate(drawn, "0123456789abcdef", letters)
        letter = F.when(c.rlike(r"\p{Lu}"), F.upper(letter)).otherwise(letter)
        digit = F.translate(drawn, "abcdef", "258036")
        return F.when(c.rlike(r"\d"), digit).when(c.rlike(r"\p{L}"), letter).otherwise(c)

    return F.array_join(F.transform(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), exchange), "")


def interleaved(between: Column, parts: Column) -> Column:
    """One text from the pieces ``between`` and the ``parts`` that follow each of them but the last."""
    return F.array_join(F.zip_with(between, parts, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def regrouped(digits: Column, original: Column) -> Column:
    """``digits`` with the spaces and signs that stand between those of ``original``."""
    return interleaved(F.split(original, r"\d"), F.regexp_extract_all(digits, F.lit(r"\d"), F.lit(0)))


def surrogate_name(atom: Column, digest: Column, attempt: Column) -> Column:
    """An invented name in the script of ``atom``, longer with every further attempt."""

    def of_script(script: str) -> Column:
        pool = F.array(*map(F.lit, SYLLABLES[script]))
        length = F.when(atom.startswith("family:"), 4).otherwise(3) + attempt
        picked = F.transform(F.sequence(F.lit(1), length), lambda i: pool[F.conv(hex_digit(digest, i), 16, 10).cast("int")])
        ending = F.when(atom.startswith("male:"), ENDINGS[script]["male"]).when(atom.startswith("female:"), ENDINGS[script]["female"])
        return F.initcap(F.concat(F.array_join(picked, ""), F.coalesce(ending, F.lit(""))))

    return F.when(atom.rlike(r"\p{IsCyrillic}"), of_script("cyrillic")).otherwise(of_script("latin"))


def atom_surrogate(atom: Column, original: Column, attempt: Column, key: str) -> Column:
    """Stand-in of one atom; ``original`` is its spelling, whose format and case it takes."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), atom), 256)
    ip = F.concat_ws(".", *[(number(digest, 1 + 4 * k, 4) % 254 + 1).cast("string") for k in range(4)])
    site = F.sha2(F.concat_ws("|", F.lit(key), F.lower(F.substring_index(original, "@", -1))), 256)
    local = same_shape(F.substring_index(original, "@", 1), digest, "bcdfghjklmnprstv")
    email = F.concat(local, F.lit("@"), F.translate(F.substring(site, 1, 10), "0123456789", "ghjkmnpqrs"), F.lit(".example.org"))
    country = F.regexp_extract(atom, COUNTRY, 0)
    digits = F.concat(country, F.substr(same_shape(atom, digest), F.length(country) + 1))
    return (
        F.when(atom.rlike("^(?:family|male|female):"), surrogate_name(atom, digest, attempt))
        .when(atom.contains("@"), email)
        .when(atom.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), ip)
        .when(atom.rlike(r"^\+?\d+$"), regrouped(digits, original))
        .otherwise(same_shape(original, digest))
    )


def redrawn_surrogate(atom: Column, original: Column, attempts: Column, key: str) -> Column:
    """Stand-in of one atom by the attempt that gave it a free one, the first unless ``attempts`` tells."""
    redrawn = F.get(F.filter(attempts, lambda x: x["atom"] == atom), F.lit(0))["attempt"]
    return atom_surrogate(atom, original, F.coalesce(redrawn, F.lit(0)), key)


def entity_surrogate(entity: Column, attempts: Column, key: str) -> Column:
    """Stand-in of a whole entity; a person keeps the form of address."""
    parts = F.array_join(F.transform(atoms(entity), lambda atom: redrawn_surrogate(atom, entity, attempts, key)), " ")
    return F.when(is_person(entity), F.concat(F.regexp_extract(entity, r"^\S+ ", 0), parts)).otherwise(parts)


def spelled_name(atom: Column) -> Column:
    """The lower-case name of a person's atom, its particles apart again."""
    return F.replace(F.substring_index(atom, ":", -1), F.lit("_"), F.lit(" "))


def bare_names(people: Column) -> Column:
    """Pattern of the names in the atoms ``people`` where they stand without a form of address.

    They must begin with a capital, particles aside, which need not be there. Initials are no names.
    """
    names = F.filter(F.transform(people, spelled_name), lambda name: ~name.endswith("."))
    names = F.transform(names, lambda name: F.regexp_replace(name, r"^(.* )", "(?:$1)?"))
    # Longer names first, so that none hides another that it begins.
    names = F.reverse(F.array_sort(F.array_distinct(names)))
    capital = rf"(?<![\p{{L}}\p{{N}}])(?=(?:(?:{PARTICLES}) )*(?:[dl]['’])?\p{{Lu}})"
    return F.when(F.size(names) > 0, F.concat(F.lit(f"{capital}(?iu:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{N}])")))


def bare_name_surrogate(name: Column, people: Column, attempts: Column, key: str) -> Column:
    """Stand-in of a bare name: that of the person's name which it is, or ends."""
    def same(atom: Column) -> Column:
        return F.concat(F.lit(" "), spelled_name(atom)).endswith(F.concat(F.lit(" "), F.lower(name)))

    atom = F.transform(F.slice(F.filter(people, same), 1, 1), lambda atom: redrawn_surrogate(atom, name, attempts, key))
    return F.get(atom, F.lit(0))


def find_redraws(spark: SparkSession, found: DataFrame, key: str) -> DataFrame | None:
    """The atoms whose first surrogate is taken, with the ``attempt`` that gives a free one.

    Of several atoms with one surrogate the least keeps it. A surrogate that equals an
    original of the corpus is free to nobody. Every round leaves far fewer than the last.
    """
    spelled = found.groupBy("atom").agg(F.min(F.lower("entity")).alias("entity"))
    spelled = stored(spark, spelled, "entities")
    named = F.regexp_extract("atom", "^(?:family|male|female):", 0)
    originals = spelled.select(F.col("atom").alias("taken"))
    waiting, given, redrawn = spelled, [originals], []
    attempt = 0
    while not waiting.isEmpty():
        drawn = F.concat(named, plain(atom_surrogate(F.col("atom"), F.col("entity"), F.lit(attempt), key)))
        offers = stored(spark, waiting.withColumn("taken", drawn), "surrogate-offers")
        owners = offers.groupBy("taken").agg(F.min("atom").alias("atom"))
        owners = stored(spark, owners.join(reduce(DataFrame.union, given), "taken", "anti"), "surrogate-owners")
        given.append(owners.select("taken"))
        if attempt:
            redrawn.append(owners.select("atom", F.lit(attempt).alias("attempt")))
        waiting = stored(spark, offers.drop("taken").join(owners, "atom", "anti"), "surrogate-redraws")
        attempt += 1
    return reduce(DataFrame.union, redrawn) if redrawn else None


def replace_private_data(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """Replace all detected entities: ``row, text, n_entities``.

    ``row`` holds all columns of ``docs`` as they came, ``text`` the text with surrogates. Entities
    are e-mail and IP addresses, phone (international or national) and card numbers, hexadecimal secrets after ``=`` or ``:``,
    and persons after a form of address, with every further mention of their names in the document.
    Equal entities (letter case and the grouping of digits aside) get equal surrogates
    in all documents, different ones different surrogates. Null texts stay null; repeated rows
    are replaced alike. Keep ``key`` secret: who knows it can test guesses. Query plans hold it, so
    event logs need the same care as the texts.
    """
    document = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")
    entities = F.regexp_extract_all(F.col("text"), F.lit(ENTITY), F.lit(0))
    mentions = docs.select(document, F.explode_outer(entities).alias("entity")).filter("entity is not null")
    mentions = mentions.select("document", "entity", F.explode(atoms(F.col("entity"))).alias("atom")).distinct()
    mentions = stored(spark, mentions, "mentions")
    redraws = find_redraws(spark, mentions, key)

    rows = docs.select(F.struct("*").alias("row"))
    none = F.array().cast("array<struct<atom: string, attempt: int>>")
    if redraws is None:
        rows = rows.withColumn("attempts", none)
    else:
        again = mentions.join(stored(spark, redraws, "redraws"), "atom").groupBy("document")
        again = stored(spark, again.agg(F.collect_set(F.struct("atom", "attempt")).alias("attempts")), "redrawn-documents")
        same = F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_hash"))
        rows = rows.join(sized(again, "attempts"), same.eqNullSafe(F.col("document")), "left").withColumn("attempts", F.coalesce("attempts", none))
    found = rows.select("row", "attempts", F.regexp_extract_all("row.text", F.lit(ENTITY), F.lit(0)).alias("found"))
    people = F.array_distinct(F.flatten(F.transform(F.filter("found", is_person), atoms)))
    found = found.withColumn("people", F.when(F.exists("found", is_person), people))
    found = found.withColumn("names", bare_names(F.col("people")))

    stand_ins = F.transform("found", lambda e: entity_surrogate(e, F.col("attempts"), key))
    pieces = found.select("row", "attempts", "found", "people", "names", F.split("row.text", ENTITY).alias("between"), stand_ins.alias("stand_ins"))

    def without_names(piece: Column) -> Column:
        mentions = F.regexp_extract_all(piece, F.col("names"), F.lit(0))
        stand_ins = F.transform(mentions, lambda name: bare_name_surrogate(name, F.col("people"), F.col("attempts"), key))
        return interleaved(F.split(piece, F.col("names")), stand_ins)

    between = F.when(F.col("names").isNotNull(), F.transform("between", without_names)).otherwise(F.col("between"))
    bare = F.aggregate("between", F.lit(0), lambda n, piece: n + F.size(F.regexp_extract_all(piece, F.col("names"), F.lit(0))))
    return pieces.select(
        "row",
        F.when(F.size("found") > 0, interleaved(between, F.col("stand_ins"))).otherwise(F.col("row.text")).alias("text"),
        (F.coalesce(F.size("found"), F.lit(0)) + F.when(F.col("names").isNotNull(), bare).otherwise(0)).alias("n_entities"),
    )


def secret_key(spark: SparkSession) -> str:
    """The key from the session's settings; without one a new key, which nobody can use again."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def documents_without_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for its private data, and how many entities it held.

    Set ``spark.viewlens.surrogates.secret`` to get the same surrogates in every run.
    """
    found = replace_private_data(spark, documents(spark, tables_dir), secret_key(spark))
    return found.select("row.doc_id", "text", "n_entities")
