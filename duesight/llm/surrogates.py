"""Replace personal data and secrets with surrogates that keep their kind and format.

Every entity gets one surrogate, derived from a secret key, wherever it occurs, and
two entities never share one. Digits stay digits, letters keep their case, a phone
number keeps its country code and punctuation, a card number keeps whether its
check digit holds, and a name keeps gender and script. Names are found by a title or
a common given name before a capitalised surname. Each part of a name has its own
surrogate, which also replaces that part where it stands alone in the same text.

Numbers without a card's check digit, ISBNs and version numbers stay as they are.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duesight.llm.tables import keep, read

WOMEN = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа"
MEN = "Mr|Herr|Monsieur|Señor|Sr|г-н"
# Common given names that are hardly ever other words.
WOMEN_GIVEN = (
    "Alice|Ana|Anna|Camille|Carmen|Catherine|Elena|Elizabeth|Emily|Emma|Fatima|Isabelle|Jane|Jennifer|Jessica|Julia|Karen|"
    "Katharina|Laura|Linda|Lisa|Lucía|Maria|María|Marie|Marta|Mary|Monika|Nancy|Nathalie|Olga|Priya|Sabine|Sarah|Sophie|Susan|Ursula|"
    "Анна|Елена|Мария|Ольга"
)
MEN_GIVEN = (
    "Ahmed|Andrew|Antonio|Brian|Carlos|Charles|Daniel|David|Edward|François|George|Hans|Jacques|James|Javier|Jean|John|José|Juan|"
    "Jürgen|Kevin|Klaus|Louis|Luis|Matthew|Michael|Miguel|Mohammed|Paul|Peter|Pierre|Rahul|Richard|Robert|Stefan|Thomas|William|Wolfgang|"
    "Алексей|Дмитрий|Иван|Сергей"
)
TITLE = rf"(?:{WOMEN}|{MEN})\.? (?:(?:Dr|Prof)\b\.? ?)*"
# One part of a name (McDonald, O'Brien), and what may stand before it: initials and particles.
PART = r"\p{Lu}(?:[\p{L}\p{M}]|['’]\p{Lu})+"
LEAD = r"(?:\p{Lu}\. ?|(?:von|van|der|den|de|la|del|di|da|al|bin) |d['’]|al-)*"
MORE = rf"(?:(?: (?!(?:{WOMEN}|{MEN})\b)|-){LEAD}{PART})"
NAME = rf"{LEAD}{PART}{MORE}{{0,4}}"
SECRET_NAMES = "password|passwd|pwd|passphrase|secret(?:[ _-]?key)?|token|(?:api|access|private)[ _-]?key"
# From the secret's name to its value; the name may be quoted, as in JSON.
ASSIGN = r"[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
GROUP = "[0-9A-Fa-f]{1,4}"
# What each kind looks like; at one place the first that fits wins. Secrets and
# names are found with the word before them, which stays.
KINDS = {
    "secret": rf"(?=[apstAPST])(?i:{SECRET_NAMES}){ASSIGN}[^\s\"'=:][^\s\"']{{7,}}",
    "access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}\b|(?:ghp|gho|ghs)_[A-Za-z0-9]{36}\b|sk-[A-Za-z0-9_-]{20,}",
    "name": rf"(?=[\p{{Lu}}г])(?:{TITLE}{NAME}|(?:{WOMEN_GIVEN}|{MEN_GIVEN}){MORE}{{1,4}})",
    "email": r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?=\d)(?<!\.)(?<!(?i:version|release|build|firmware)[ :]{0,2})(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "ipv6": rf"(?=[A-Fa-f:]*\d)(?:(?:{GROUP}:){{7}}{GROUP}|(?:{GROUP}:){{1,6}}(?::{GROUP}){{1,6}}|(?:{GROUP}:){{2,7}}:)(?![\p{{L}}\p{{N}}:])",
    "ssn": r"(?<!-)\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!-)\d(?:[ -]?\d){12,18}(?![\d-])",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
}
# None starts inside a word, which spares most places of a text the comparison.
ANY = r"(?<![\p{L}\p{N}])(?:" + "|".join(KINDS.values()) + ")"
BEFORE = rf"^((?i:{SECRET_NAMES}){ASSIGN}|{TITLE})"
# Stands before and after each entity; texts may hold its first character, which is then followed by another one.
MARK, ESCAPED = "\x01\x03", "\x01\x02"
DIGITS = ("phone", "card", "ssn")
ROUNDS = 50
# After so many draws a surrogate may be longer than its entity, so that none is ever without.
SAME_LENGTH = 3


def is_card(found: Column) -> Column:
    """Whether the check digit is a card's; books have 13 digits from 978 or 979."""
    digits = F.regexp_replace(found, r"\D", "")
    return (F.pmod(check_sum(digits), F.lit(10)) == 0) & ~digits.rlike(r"^97[89]\d{10}$")


def kind_of(found: Column) -> Column:
    """The kind of a matched string, from its own characters; empty for a number that is no card."""
    tests = {
        "secret": found.rlike(f"^(?i:{SECRET_NAMES}){ASSIGN}"),
        "name": found.rlike(f"^(?:{TITLE}{NAME}|(?:{WOMEN_GIVEN}|{MEN_GIVEN})[ -])") & ~found.contains("@"),
        "email": found.contains("@") & ~found.rlike(r"\s"),
        "access_key": found.rlike("^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pos]_|^sk-"),
        "iban": found.rlike(r"^[A-Z]{2}\d{2}[ A-Z0-9]{10,}$"),
        "ip": found.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"),
        "ipv6": found.rlike("^[0-9A-Fa-f]+:[0-9A-Fa-f:]+$"),
        "ssn": found.rlike(r"^\d{3}-\d{2}-\d{4}$"),
        "phone": found.rlike(r"^[+(]|^\d{3}[ .-]\d{3}[ .-]\d{4}$"),
        "card": found.rlike(r"^[\d -]+$") & is_card(found),
        "": found.rlike(r"^[\d -]+$"),
    }
    return F.coalesce(*(F.when(test, F.lit(kind)) for kind, test in tests.items()), F.lit("secret"))


def identity(kind: Column, found: Column) -> Column:
    """Spellings of one entity share this value: digits of a number, an address in lower case."""
    digits = F.regexp_replace(found, r"\D", "")
    return F.when(kind.isin(*DIGITS), digits).when(kind.isin("email", "ipv6"), F.lower(found)).otherwise(found)


def digest_byte(digest: Column, i: Column) -> Column:
    return F.conv(F.substring(digest, 2 * i + 1, F.lit(2)), 16, 10).cast("int")


def masked(value: Column, digest: Column, letters: Column) -> Column:
    """``value`` with each digit and letter swapped for another of its class."""

    def swap(c: Column, i: Column) -> Column:
        b = digest_byte(digest, i)
        return (
            F.when(c.rlike("[0-9]"), (b % 10).cast("string"))
            .when(c.rlike("[A-Z]"), F.char(65 + b % letters))
            .when(c.rlike(r"\p{L}"), F.char(97 + b % letters))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def check_sum(digits: Column) -> Column:
    """The sum that a valid card number has divisible by ten."""
    back = F.split(F.reverse(digits), "")
    return F.aggregate(
        F.transform(back, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(2 * c.cast("int") - F.when(c.cast("int") > 4, 9).otherwise(0))),
        F.lit(0), lambda s, x: s + x,
    )


def candidate(key: str, attempt: int) -> Column:
    """The surrogate of the row's (kind, value) at an attempt."""
    kind, value = F.col("kind"), F.col("value")
    seed = F.concat_ws("|", F.lit(key), kind, value, F.lit(str(attempt)))
    blocks = F.sequence(F.lit(0), F.ceil(F.length(value) / 64).cast("int"))
    digest = F.array_join(F.transform(blocks, lambda b: F.sha2(F.concat(seed, F.lit("|"), b.cast("string")), 512)), "")
    letters = F.when((kind == "secret") & value.rlike("^[0-9a-f]+$"), 6).otherwise(26)
    plain = masked(value, digest, letters)
    dot = F.length(value) - F.length(F.substring_index(value, ".", -1))
    octets = F.transform(
        F.split(value, r"\."),
        lambda o, i: F.when(F.length(o) == 1, 1 + digest_byte(digest, i) % 9)
        .when(F.length(o) == 2, 10 + digest_byte(digest, i) % 90)
        .otherwise(100 + digest_byte(digest, i) % 124)
        .cast("string"),
    )
    head = F.concat(F.substring(value, 1, 1), F.substring(plain, F.lit(2), F.length(value) - 2))
    wrong = F.pmod(check_sum(value), F.lit(10))  # kept, so valid stays valid
    card = F.concat(head, F.pmod(wrong - check_sum(F.concat(head, F.lit("0"))), F.lit(10)).cast("string"))
    russian = value.rlike(r"\p{IsCyrillic}")
    syllable = lambda i: F.concat(
        F.substring(F.when(russian, "бвдклмнрст").otherwise("bdklmnrstv"), digest_byte(digest, i) % 10 + 1, F.lit(1)),
        F.substring(F.when(russian, "аеиоу").otherwise("aeiou"), digest_byte(digest, i + 20) % 5 + 1, F.lit(1)),
    )
    end = F.when(F.col("gender") == "woman", F.when(russian, "на").otherwise("na")).otherwise(F.when(russian, "н").otherwise("n"))
    name = F.initcap(F.concat(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(1 + attempt)), syllable), ""), end))
    local = F.length(F.substring_index(value, "@", 1))
    ipv6 = F.regexp_replace(F.concat(F.lit("fd"), F.substring(digest, 1, 30)), "(.{4})(?!$)", "$1:")
    more = F.translate(F.substring(F.sha2(F.concat(seed, F.lit("|more")), 256), 1, max(0, attempt - SAME_LENGTH + 1)), "abcdef", "123456")
    mail = F.concat(F.substring(plain, F.lit(1), local), more, F.substring(plain, local + 1, dot - local), F.substring(value, dot + 1, F.length(value)))
    same = (
        F.when(kind == "email", mail)
        .when(kind == "access_key", F.concat(F.substring(value, 1, 4), F.substring(plain, F.lit(5), F.length(value))))
        .when(kind == "iban", F.concat(F.substring(value, 1, 2), F.substring(plain, F.lit(3), F.length(value))))
        .when(kind == "ip", F.array_join(octets, ".") if attempt < SAME_LENGTH else ipv6)
        .when(kind == "ipv6", ipv6)
        .when(kind == "card", card)
        .when(kind == "phone", F.concat(F.substring(value, 1, 1), F.substring(plain, F.lit(2), F.length(value))))
        .when(kind == "name", name)
        .otherwise(plain)
    )
    return F.when(kind.isin("email", "ip", "ipv6", "name"), same).otherwise(F.concat(same, more))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A distinct surrogate for each (kind, gender, value), none of them a real value.

    Entities whose surrogate is taken, or is itself found in the texts, draw again
    until none is left.
    """
    open_ones, done = entities, []
    for attempt in range(ROUNDS):
        drawn = open_ones.withColumn("surrogate", candidate(key, attempt))
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("value", "gender"))
        drawn = drawn.withColumn("turn", first)
        taken = [entities.select("kind", F.col("value").alias("surrogate")), *(d.select("kind", "surrogate") for d in done)]
        good = drawn.filter("turn = 1").drop("turn").join(reduce(DataFrame.unionByName, taken), ["kind", "surrogate"], "left_anti")
        done.append(keep(good, "surrogates"))
        open_ones = open_ones.join(done[-1].select("kind", "gender", "value"), ["kind", "gender", "value"], "left_anti")
        if open_ones.isEmpty():
            return reduce(DataFrame.unionByName, done)
    raise ValueError("no free surrogates left for some entities")


def formatted(found: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the spelling of this occurrence."""
    place = lambda i: F.length(F.regexp_replace(F.substring(found, F.lit(1), i + 1), r"\D", ""))
    filled = F.transform(F.split(found, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(surrogate, place(i), F.lit(1))).otherwise(c))
    shout = kind.isin("email", "ipv6") & (found == F.upper(found))
    longer = F.substring(surrogate, place(F.length(found)) + 1, F.length(surrogate))
    return F.when(kind.isin(*DIGITS), F.concat(F.array_join(filled, ""), longer)).when(shout, F.upper(surrogate)).otherwise(surrogate)


def replace_lone_names(text: Column, names: Column) -> Column:
    """``text`` with each whole word that is a key of the map ``names`` replaced by its value."""
    word = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(F.map_keys(names), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    new = F.transform(F.regexp_extract_all(text, word, F.lit(0)), lambda found: names[found])
    pieces = F.zip_with(F.split(text, word, -1), F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, b))
    return F.when(F.size(names) > 0, F.array_join(pieces, "")).otherwise(text)


def cut_at_entities(text: Column) -> Column:
    """``text`` in pieces: what lies between entities at even places, the entities at odd ones."""
    marked = F.regexp_replace(F.replace(text, F.lit(MARK[0]), F.lit(ESCAPED)), ANY, f"{MARK}$0{MARK}")
    return F.transform(F.split(marked, MARK, -1), lambda piece: F.replace(piece, F.lit(ESCAPED), F.lit(MARK[0])))


def entity_parts(texts: DataFrame) -> DataFrame:
    """text_key, at, part, before, found, kind, gender and value of all that is replaced.

    A name is cut into its parts, each with what stands before it.
    """
    spots = texts.select("text_key", F.posexplode("pieces").alias("at", "all")).filter("at % 2 = 1")
    spots = spots.withColumn("kind", kind_of(F.col("all"))).filter("kind <> ''")
    before = F.when(F.col("kind").isin("secret", "name"), F.regexp_extract("all", BEFORE, 1)).otherwise("")
    spots = spots.withColumn("before", before).withColumn("found", F.substring("all", F.length("before") + 1, F.length("all")))
    woman = F.col("before").rlike(f"^({WOMEN})\\b") | ((F.col("before") == "") & F.col("found").rlike(f"^({WOMEN_GIVEN})[ -]"))
    gender = F.when(F.col("kind") != "name", "").when(woman, "woman").otherwise("man")
    parts = F.when(F.col("kind") == "name", F.regexp_extract_all("found", F.lit(f"[ -]?{LEAD}{PART}"), F.lit(0))).otherwise(F.array("found"))
    spots = spots.withColumn("gender", gender).select("text_key", "at", "before", "kind", "gender", F.posexplode(parts).alias("part", "piece"))
    found = F.when(F.col("kind") == "name", F.regexp_extract("piece", f"({PART})$", 1)).otherwise(F.col("piece"))
    lead = F.regexp_replace(F.expr("left(piece, length(piece) - length(found))"), r"\p{Lu}\. ?", "")
    before = F.concat(F.when(F.col("part") == 0, F.col("before")).otherwise(""), lead)
    spots = spots.withColumn("found", found).withColumn("before", before)
    return spots.select("text_key", "at", "part", "before", "found", "kind", "gender", identity(F.col("kind"), F.col("found")).alias("value"))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every detected entity in ``text`` replaced; other columns and rows stay.

    Null and empty texts, and texts without entities, come back unchanged. Equal
    texts get equal results, whatever their ids. Initials in a name are left out.
    An empty ``key`` is an error, as anyone could compute the surrogates again.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    # The texts are searched once; input columns stay in a struct of their own, so no name can clash.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), cut_at_entities(F.col("text")).alias("pieces"))
    rows = keep(rows.withColumn("text_key", F.when(F.size("pieces") > 1, F.sha2("row.text", 256))), "cut_texts")
    clean, marked = rows.filter("text_key is null"), rows.filter("text_key is not null")
    spots = keep(entity_parts(marked.groupBy("text_key").agg(F.first("pieces").alias("pieces"))), "entities")
    names = keep(assign_surrogates(keep(spots.select("kind", "gender", "value").distinct(), "entity_values"), key), "surrogate_values")
    surrogate = formatted(F.col("found"), F.col("kind"), F.col("surrogate"))
    new = spots.join(names, ["kind", "gender", "value"])
    # A part that a text gives to both genders stands alone as one of them.
    lone = new.filter("kind = 'name'").groupBy("text_key", "value").agg(F.min_by("surrogate", F.struct("at", "part")).alias("surrogate"))
    lone = lone.groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("names"))
    new = new.groupBy("text_key", "at").agg(F.array_sort(F.collect_list(F.struct("part", F.concat("before", surrogate).alias("new")))).alias("parts"))
    new = new.groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("at", F.array_join("parts.new", "")))).alias("new"))
    done = marked.join(new.join(lone, "text_key", "left"), "text_key", "left")
    swapped = F.transform("pieces", lambda piece, i: F.coalesce(F.col("new")[i], piece))
    done = done.withColumn("text", F.array_join(swapped, ""))
    done = done.withColumn("text", F.when(F.col("names").isNull(), F.col("text")).otherwise(replace_lone_names(F.col("text"), F.col("names"))))
    return clean.select("row.*").unionByName(done.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*"))


def surrogate_key(spark: SparkSession) -> str:
    """The key in ``spark.duesight.surrogateKey``; without one, each run draws its own, which nobody keeps."""
    return spark.conf.get("spark.duesight.surrogateKey", None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates; set ``spark.duesight.surrogateKey`` to get the same ones in every run."""
    return replace_entities(read(spark, tables_dir, "documents"), surrogate_key(spark))
