"""Personal data replaced by keyed surrogates that keep type, format and identity.

E-mail and IP addresses, phone, card and account numbers, social security
numbers and names are found in whole texts. A form of address tells a name; from
then on each of its words is replaced wherever it stands in that text, with or
without the form of address, before or after it. Each distinct entity, and each
word of a name, gets one surrogate, derived from a secret key: digits become
digits, letters become letters of the same case and script, and separators
stay. Names keep a masculine or feminine ending as their form of address asks,
card numbers a valid check digit, and e-mail addresses their top-level domain.
Spellings of one entity (``+1 (415) 555-0100`` and ``+1 415-555-0100``) share
its surrogate, so references between and inside texts still agree. Surrogates
that two entities share, or that equal an entity of the corpus, are derived
anew until none is left.

All of it is column expressions and joins; only texts with entities are taken
apart. A null text stays null and counts as having no entity. Rows may repeat
and ids may be null; each comes back with its own text. All other columns stay
as they are, whatever their names. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import written

# Forms of address and the gender they imply.
MASCULINE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Г-н")
FEMININE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Г-жа")

# Phone numbers without + or parentheses, told from dates and plain figures by how their digits are grouped.
NATIONAL = (
    r"(?<![\p{L}\p{N}])(?<![0-9][.,/-])(?:"
    # 415-555-0100, 1 415 555 0100, 8 800 555-35-35, 91 234 56 78
    r"(?:[018][ .-])?[0-9]{2,3}[ ./-][0-9]{3}[ .-](?:[0-9]{4}|[0-9]{2}[ .-][0-9]{2})"
    # 138 1234 5678
    r"|1[3-9][0-9][ -][0-9]{4}[ -][0-9]{4}"
    # 01 23 45 67 89
    r"|0[1-9](?:[ .-][0-9]{2}){4}"
    # 06-12345678, 02 9876 5432
    r"|0[1-9][ .-](?:[0-9]{6,8}|[0-9]{3,4}[ .-][0-9]{4})"
    # 030 1234567, 089/12 34 56, 0171 123 45 67, 020 7946 0958, 0049 30 1234567
    r"|(?:0[1-9][0-9]{1,3}|00[1-9][0-9]{0,2}[ .-]?[0-9]{2,4})(?:[ .-]| ?/ ?)"
    r"(?:[0-9]{5,8}|[0-9]{3,4}[ .-][0-9]{3,4}|[0-9]{3}(?:[ .-][0-9]{2}){2}|[0-9]{2}(?:[ .-][0-9]{2}){2,3})"
    r")(?![\p{L}\p{N}]|[.,-][0-9])"
)

#: Entity kinds in the order in which they are tried at a position.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": r"(?<![\p{N}.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    "ssn": r"(?<![\p{L}\p{N}-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}\p{N}-])",
    "phone": r"(?<![\p{L}\p{N}])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|(?<=\+[0-9 .-]{1,5})[0-9]{2,4}[ .-]?)[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![\p{L}\p{N}])|" + NATIONAL,
    "card": r"(?<![\p{L}\p{N}])[0-9](?:[ -]?[0-9]){12,18}(?![\p{L}\p{N}])",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
}
ENTITY = "|".join(KINDS.values())
# A word of a name: a capital or a letter of a script without capitals, then more letters; not the 's after it.
NAME_WORD = r"[\p{Lu}\p{Lo}](?:[\p{L}\p{M}]|['’-](?=\p{L})(?!s(?!\p{L})))+"
#: A form of address, initials, and one or two words, which are group 1.
ADDRESSED = r"(?<![\p{L}\p{N}])(?:" + "|".join(MASCULINE + FEMININE) + rf")\.? (?:\p{{Lu}}\. ?)*({NAME_WORD}(?: (?:\p{{Lu}}\. ?)*{NAME_WORD})?)"


def _letters_from(first: int, last: int) -> str:
    return "".join(map(chr, range(first, last + 1)))


# Small letters of each script from which surrogates are made; letters of all other scripts become Latin ones.
SCRIPTS = {
    "Latin": "abcdefghijklmnopqrstuvwxyz", "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "Greek": "αβγδεζηθικλμνξοπρστυφχψω",
    "Armenian": _letters_from(0x561, 0x586), "Georgian": _letters_from(0x10D0, 0x10F0), "Hebrew": _letters_from(0x5D0, 0x5EA),
    "Arabic": _letters_from(0x641, 0x64A), "Devanagari": _letters_from(0x915, 0x939), "Thai": _letters_from(0xE01, 0xE2E),
    "Hiragana": _letters_from(0x304B, 0x3062), "Katakana": _letters_from(0x30AB, 0x30C2), "Hangul": _letters_from(0xAC00, 0xAEFF),
    "Han": _letters_from(0x4E00, 0x50FF),
}
FEMALE_END = {"Latin": "a", "Cyrillic": "а", "Greek": "α"}
MALE_END = {"Latin": "n", "Cyrillic": "н", "Greek": "ς"}
#: Turns in which surrogates that clash are derived anew at their old length.
SAME_LENGTH = 7


def _kind(entity: Column) -> Column:
    kind = F.lit("name")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _canonical(entity: Column, kind: Column) -> Column:
    """What all spellings of an entity have in common: lower-case letters and digits (IP addresses keep their dots)."""
    bare = F.regexp_replace(F.lower(entity), r"[^\p{L}\p{N}]", "")
    return F.when(kind.isin("ip", "email"), F.lower(entity)).otherwise(bare)


def _letters(value: Column, key: str, turn: Column) -> Column:
    """``value`` with every letter and digit replaced by a keyed one of its class."""
    stream = F.sha2(F.concat_ws("\x1f", F.lit(key), turn, value), 512)

    def one(c: Column, i: Column) -> Column:
        # Longer values than the hash take further hashes, numbered by position.
        part = F.when(i < 63, F.substring(stream, i * 2 + 1, 4)).otherwise(
            F.substring(F.sha2(F.concat_ws("\x1f", stream, i), 256), 1, 4))
        number = F.conv(part, 16, 10).cast("int")
        new = F.when(c.rlike("^[0-9]$"), (number % 10).cast("string"))
        for script, alphabet in SCRIPTS.items():
            new = new.when(c.rlike(rf"^\p{{Is{script}}}$"), F.substring(F.lit(alphabet), number % len(alphabet) + 1, 1))
        return new.when(c.rlike(r"^\p{L}$"), F.substring(F.lit(SCRIPTS["Latin"]), number % 26 + 1, 1)).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _check_digit(digits: Column) -> Column:
    """The Luhn digit that completes ``digits``."""
    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, F.when(c.cast("int") > 4, c.cast("int") * 2 - 9).otherwise(c.cast("int") * 2)).otherwise(c.cast("int"))),
        F.lit(0), lambda a, b: a + b)
    return ((F.lit(10) - total % 10) % 10).cast("string")


def _surrogate(kind: Column, value: Column, gender: Column, key: str, turn: Column) -> Column:
    """A canonical surrogate of the same type and, but for IP addresses, the same length as ``value``."""
    new = _letters(value, key, turn)
    octets = F.sha2(F.concat_ws("\x1f", F.lit(key), turn, value), 256)
    ip = F.concat_ws(".", *(F.conv(F.substring(octets, at, 2), 16, 10).cast("int") % 223 + 1 for at in (1, 3, 5, 7)))
    top = F.regexp_extract(value, r"\.[^.]*$", 0)
    card = F.substring(new, F.lit(1), F.length(value) - 1)
    end = F.lit("")
    for ends, which in ((FEMALE_END, "f"), (MALE_END, "m")):
        for script, letter in ends.items():
            end = F.when((gender == which) & value.rlike(rf"\p{{Is{script}}}$"), letter).otherwise(end)
    return (
        F.when(kind == "ip", ip)
        .when(kind == "email", F.concat(F.substring(new, F.lit(1), F.length(value) - F.length(top)), top))
        .when(kind == "card", F.concat(card, _check_digit(card)))
        .when((kind == "name") & (end != ""), F.concat(F.substring(new, F.lit(1), F.length(value) - 1), end))
        .when(kind == "account", F.concat(F.substring(value, 1, 2), F.substring(new, F.lit(3), F.length(value))))
        .otherwise(new)
    )


def _spelled(entity: Column, kind: Column, new: Column) -> Column:
    """The canonical surrogate in the spelling of ``entity``: its case and separators.

    What a longer surrogate has left is appended.
    """
    old = F.split(entity, "")
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))

    def pour(a: Column, c: Column) -> Column:
        letter = F.substring(new, a.at, F.lit(1))
        taken = c.rlike(r"^[\p{L}\p{N}]$")
        return F.struct(
            F.concat(a.text, F.when(taken, F.when(c.rlike(r"^\p{Lu}$"), F.upper(letter)).otherwise(letter)).otherwise(c)).alias("text"),
            (a.at + taken.cast("int")).alias("at"))

    def rest(a: Column) -> Column:
        left = F.substring(new, a.at, F.length(new))
        return F.concat(a.text, F.when(entity.rlike(r"\p{Lu}\P{L}*$"), F.upper(left)).otherwise(left))

    return F.when(kind.isin("ip", "email"), new).otherwise(F.aggregate(old, start, pour, rest))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, value, surrogate)`` for distinct ``(kind, value, gender)``: no surrogate twice, none an entity itself."""
    def derived(rows: DataFrame, turn: int) -> DataFrame:
        # Short values, such as names of two letters, can run out of free surrogates; they get ever longer ones.
        more, value = max(0, turn - SAME_LENGTH), F.col("value")
        longer = F.when(F.col("kind") == "email", F.concat(F.lit("x" * more), value)).otherwise(
            F.concat(value, F.repeat(F.substring(value, -1, 1), F.lit(more))))
        return rows.withColumn("surrogate", _surrogate(F.col("kind"), longer, F.col("gender"), key, F.lit(turn)))

    table, turn = written(derived(entities, 0), "surrogates"), 0
    while True:
        owners = table.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"), F.count(F.lit(1)).alias("n"))
        taken = entities.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        clash = table.join(owners.where("n > 1"), ["kind", "surrogate"], "left").join(taken, ["kind", "surrogate"], "left")
        again = written(clash.where("value <> owner or real").select("kind", "value", "gender"), "clashes")
        if again.isEmpty():
            return table
        turn += 1
        table = written(table.join(again, ["kind", "value"], "left_anti").unionByName(derived(again, turn)), "surrogates")


def _with_names(names: Column) -> Column:
    """The pattern of all entities of a text in which ``names`` are the words of names."""
    # The longest word first: of Anna and Anna-Lena the longer one is meant where both fit.
    words = F.array_join(F.array_sort(names, lambda a, b: F.length(b) - F.length(a)), "|")
    return F.when(F.size(names) > 0, F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{N}])(?:"), words, F.lit(r")(?![\p{L}\p{N}])"))).otherwise(ENTITY)


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates for all entities in ``text_col``, plus ``n_entities``, how many were replaced.

    Each word of a name counts as an entity.
    """
    text = F.coalesce(F.col("doc").getField(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc")).withColumn("people", F.regexp_extract_all(text, F.lit(ADDRESSED), F.lit(0)))
    # Initials have one letter and need no surrogate.
    names = F.array_distinct(F.flatten(F.transform("people", lambda p: F.regexp_extract_all(
        F.regexp_extract(p, ADDRESSED, 1), F.lit(NAME_WORD), F.lit(0)))))
    rows = rows.withColumn("names", F.when(F.size("people") > 0, names).otherwise(F.array().cast("array<string>")))
    hits = F.regexp_extract_all(text, _with_names(F.col("names")), F.lit(0))
    split = written(rows.withColumn("hits", hits).select(
        F.monotonically_increasing_id().alias("row"), "doc", "people", "names", F.when(F.size("hits") > 0, F.col("hits")).alias("hits")), "entities")
    found = split.where("hits is not null").select("row", "people", F.posexplode("hits").alias("at", "entity"))
    found = found.withColumn("kind", _kind(F.col("entity"))).withColumn("value", _canonical(F.col("entity"), F.col("kind")))
    feminine = F.exists("people", lambda p: p.rlike(r"^(?:" + "|".join(FEMININE) + r")\b") & p.contains(F.col("entity")))
    gender = F.when(F.col("kind") == "name", F.when(feminine, "f").otherwise("m")).otherwise("")
    found = written(found.withColumn("gender", gender).drop("people"), "mentions")
    table = surrogate_table(found.groupBy("kind", "value").agg(F.min("gender").alias("gender")), key)
    new = (
        found.join(table.select("kind", "value", "surrogate"), ["kind", "value"])
        .select("row", F.struct("at", _spelled(F.col("entity"), F.col("kind"), F.col("surrogate")).alias("new")).alias("m"))
        .groupBy("row").agg(F.sort_array(F.collect_list("m")).alias("m"))
    )
    gaps = F.split(text, _with_names(F.col("names")), -1)
    rebuilt = F.array_join(F.transform(gaps, lambda g, i: F.concat(g, F.coalesce(F.get("m", i).new, F.lit("")))), "")
    whole = split.where("hits is null").select("doc", F.lit(0).alias("n_entities"))
    changed = split.where("hits is not null").join(new, "row").select(
        F.col("doc").withField(text_col, rebuilt).alias("doc"), F.size("m").alias("n_entities"))
    return whole.union(changed).select("doc.*", "n_entities")
