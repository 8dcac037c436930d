"""Replacing personal data by keyed surrogates of the same kind and look.

The same value always gets the same surrogate, so mentions stay connected
within and across documents; different values get different ones, and no
surrogate equals a value that occurs in the corpus. Without the key the
values cannot be found again. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmarts.sources.catalog import cut_lineage

_MALE = ["Mr", "Mister", "Herr", "Señor", "Monsieur", "Господин"]
_FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Госпожа"]
_NAME = r"\p{Lu}(?:\p{L}|['-](?!s(?!\p{L}))(?=\p{L}))+"  # without a final 's
_HEX = "[0-9a-fA-F]{1,4}"

#: What each kind of value looks like. The first kind that fits at a place counts.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?<!\w)[0-9a-fA-F]{32,128}(?!\w)",
    "token": r"(?<!\w)(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,255})(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?!\w)",
    "card": r"(?<![\w.])(?:\d{4}(?<gap>[ -]?)\d{4}\k<gap>\d{4}\k<gap>\d{4}|3[47]\d{2}(?<space>[ -]?)\d{6}\k<space>\d{5})(?!\w)",
    "ssn": r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "ipv6": rf"(?<![\w:])(?=[a-fA-F:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])",
    "ip": r"(?<![\w.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?![\w]|\.\d)",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?\(?\d{2,4}\)?[ .-]\d{3}[ .-]\d{4}(?!\w)|(?<![\w.])\+\d{8,15}(?!\w)",
    "person": rf"(?<!\w)(?:{'|'.join(_MALE + _FEMALE)})\.? {_NAME}(?: {_NAME})?",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
_ANY_OR_NAME = rf"{_ANY}|(?<![\p{{L}}\w]){_NAME}"

#: Beginnings of invented names by script and gender; surnames go by script only, with a gendered ending.
_GIVEN = {
    "latin_m": ["Al", "Ben", "Car", "Dan", "Er", "Fin", "Hen", "Jon", "Le", "Mar", "Nor", "Os", "Pet", "Rob", "Tim", "Vic"],
    "latin_f": ["Al", "Bel", "Car", "Dor", "El", "Fion", "Hel", "Jul", "Le", "Mar", "Nor", "Ol", "Pol", "Ros", "Tin", "Viv"],
    "cyrillic_m": ["Ан", "Бор", "Вик", "Глеб", "Дан", "Ев", "Зах", "Ил", "Кир", "Лев", "Мак", "Ник", "Ол", "Пав", "Ром", "Тим"],
    "cyrillic_f": ["Ан", "Бел", "Вер", "Гал", "Дар", "Ев", "Зин", "Ир", "Кир", "Лар", "Мар", "Нин", "Ол", "Пол", "Рим", "Там"],
}
_ENDING = {"latin_m": "o", "latin_f": "a", "cyrillic_m": "ий", "cyrillic_f": "ия"}
_SURNAME_ENDING = {"latin_m": "er", "latin_f": "er", "cyrillic_m": "ов", "cyrillic_f": "ова"}
_SYLLABLES = {
    "latin": ["ba", "del", "fi", "gor", "ha", "kel", "li", "mon", "na", "ral", "si", "tor", "va", "wel", "zi", "dor"],
    "cyrillic": ["ба", "дел", "фи", "гор", "ха", "кел", "ли", "мон", "на", "рал", "си", "тор", "ва", "вел", "зи", "дор"],
}


def _parts(mention: Column) -> Column:
    """What of a mention gets surrogates: (kind, value) of the whole, or of each name of a person."""
    whole = [F.when(mention.rlike(f"^(?:{p})$"), F.lit(kind)) for kind, p in PATTERNS.items() if kind != "person"]
    kind = F.coalesce(*whole, F.lit("person"))
    names = F.slice(F.split(mention, " "), 2, 2)
    gender = F.when(mention.rlike(rf"^(?:{'|'.join(_FEMALE)})\b"), "_f").otherwise("_m")
    script = F.when(mention.rlike(r"\p{IsCyrillic}$"), "cyrillic").otherwise("latin")
    surname = F.when(script == "latin", "surname_latin_m").otherwise(F.concat(F.lit("surname_"), script, gender))  # one for a whole family
    named = F.transform(
        names,
        lambda n, i: F.struct(F.when(i < F.size(names) - 1, F.concat(F.lit("given_"), script, gender)).otherwise(surname).alias("kind"), n.alias("value")),
    )
    return F.when(kind == "person", named).otherwise(F.array(F.struct(kind.alias("kind"), mention.alias("value"))))


def _surrogate(key: Column, kind: Column, value: Column, attempt: int) -> Column:
    """Keyed replacement of a value: digits for digits, letters for letters, names for names."""
    stream = lambda *of: F.sha2(F.concat_ws("\n", key, F.lit(str(attempt)), *of), 512)
    byte = lambda digest, i: F.conv(F.substring(digest, 2 * (i % 64) + 1, 2), 16, 10).cast("int")

    def same_look(text: Column, digest: Column, letters: int) -> Column:
        """Every digit and letter drawn anew within its class; hexadecimal text stays so with 6 letters."""
        sign = lambda c, i: (
            F.when(c.rlike("[0-9]"), (byte(digest, i) % 10).cast("string"))
            .when(c.rlike(r"\p{Lu}"), F.chr(byte(digest, i) % letters + 65))
            .when(c.rlike(r"\p{L}"), F.chr(byte(digest, i) % letters + 97))
            .otherwise(c)
        )
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: sign(c, i)), "")

    def luhn(number: Column) -> Column:
        digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))
        value = lambda d, i: d.try_cast("int") * (1 + i % 2) - F.when((i % 2 == 1) & (d.try_cast("int") > 4), 9).otherwise(0)
        return F.aggregate(F.transform(digits, value), F.lit(0), lambda a, b: a + b)

    digest = stream(kind, F.lower(value))
    drawn = same_look(value, digest, 26)
    last = F.pmod(F.right(drawn, F.lit(1)).try_cast("int") + luhn(value) - luhn(drawn), F.lit(10)).cast("string")
    card = F.concat(F.substring(drawn, F.lit(1), F.char_length(drawn) - 1), last)  # keeps a valid check digit valid
    domain = F.translate(F.substring(stream(F.lower(F.substring_index(value, "@", -1))), 1, 8), "0123456789", "ghijklmnop")
    country = F.regexp_extract(value, r"^\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)", 0)
    phone = F.concat(country, F.substring(drawn, F.char_length(country) + 1, F.char_length(value)))
    account = F.substring(drawn, F.lit(5), F.char_length(drawn))
    moved = F.split(F.concat(F.regexp_replace(account, " ", ""), F.substring(value, 1, 2), F.lit("00")), "")
    remainder = F.aggregate(moved, F.lit(0), lambda a, c: F.when(c.rlike("[0-9]"), a * 10 + c.try_cast("int")).otherwise(a * 100 + F.ascii(c) - 55) % 97)
    iban = F.concat(F.substring(value, 1, 2), F.lpad((98 - remainder).cast("string"), 2, "0"), account)  # with valid check digits
    token = F.concat(F.substring(value, 1, 4), F.substring(drawn, F.lit(5), F.char_length(drawn)))
    email = F.concat(same_look(F.substring_index(value, "@", 1), digest, 26), F.lit("@"), domain, F.lit(".example.com"))
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: byte(digest, i).cast("string")), ".")
    name = F.lit(None).cast("string")
    pick = lambda of, at: F.element_at(F.array(*map(F.lit, of)), byte(digest, F.lit(at)) % len(of) + 1)
    for group, given in _GIVEN.items():
        more = [pick(_SYLLABLES[group[:-2]], i + 1) for i in range(2 + attempt)]  # every attempt has more names to give
        name = F.when(kind == f"given_{group}", F.concat(pick(given, 0), *more[1:], F.lit(_ENDING[group]))).otherwise(name)
        name = F.when(kind == f"surname_{group}", F.initcap(F.concat(*more, F.lit(_SURNAME_ENDING[group])))).otherwise(name)
    name = F.when(value == F.upper(value), F.upper(name)).otherwise(name)
    return (
        F.when(kind == "email", email).when(kind == "card", card).when(kind == "ip", octets)
        .when(kind.isin("secret", "ipv6"), same_look(value, digest, 6)).when(kind == "phone", phone)
        .when(kind == "iban", iban).when(kind == "token", token).when(kind == "ssn", drawn).otherwise(name)
    )


def draw_surrogates(values: DataFrame, key: str, attempt: int) -> DataFrame:
    """``values`` (kind, value) with a ``surrogate`` each. The key is data and no literal, so no plan or event log shows it."""
    secret = values.sparkSession.createDataFrame([(key,)], "key string").scalar()
    return values.withColumn("key", secret).withColumn("surrogate", _surrogate(F.col("key"), F.col("kind"), F.col("value"), attempt)).drop("key")


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Return (kind, value, surrogate) for the distinct ``values`` (kind, value), without collisions.

    A surrogate that two values share goes to the first; one that is itself a
    value of the corpus goes to none. The others draw again until none is left.
    """
    open_values = cut_lineage(values.distinct())
    taken = open_values.select(F.col("value").alias("surrogate"))
    done: list[DataFrame] = []
    attempt = 0
    while not open_values.isEmpty():
        drawn = draw_surrogates(open_values, key, attempt)
        winners = drawn.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("w")).join(taken, "surrogate", "left_anti")
        winners = cut_lineage(winners.select("w.kind", "w.value", "surrogate"))
        done.append(winners)
        taken = taken.union(winners.select("surrogate"))
        open_values = cut_lineage(open_values.join(winners, ["kind", "value"], "left_anti"))
        attempt += 1
    return reduce(DataFrame.union, done, values.select("kind", "value", F.lit("").alias("surrogate")).limit(0))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Return (doc_id, text, n_replaced) for every row of ``docs``, its personal data replaced.

    A person is found by a title before the name; the same names without one
    are then replaced in the whole text. NULL texts stay NULL with 0
    replacements, and all other characters stay as they are. Rows are matched by id and text together, so NULL or
    repeated ids do no harm.
    """
    mentions = F.regexp_extract_all("text", F.lit(_ANY), F.lit(0))
    row = F.xxhash64("doc_id", "text")
    found = docs.where(F.col("text").rlike(_ANY)).select(row.alias("row"), F.explode(F.array_distinct(mentions)).alias("mention"))
    parts = cut_lineage(found.select("row", F.explode(_parts(F.col("mention"))).alias("p")).select("row", "p.*").distinct())
    surrogates = assign_surrogates(parts.select("kind", "value"), key)
    entry = F.struct(F.concat_ws(":", "kind", "value"), "surrogate")
    by_row = parts.join(surrogates, ["kind", "value"]).groupBy("row").agg(F.map_from_entries(F.collect_list(entry)).alias("known"))
    name = lambda p: F.col("known")[F.concat_ws(":", p["kind"], p["value"])]

    def renewed(mention: Column) -> Column:
        """What stands in place of a mention; a name without title stays unless the text has it with one."""
        parts = _parts(mention)
        titled = F.when(F.substring_index(parts[0]["kind"], "_", 1).isin("given", "surname"), F.split(mention, " ")[0])
        kinds = ["surname_latin_m", "surname_cyrillic_m", "surname_cyrillic_f", *(f"given_{group}" for group in _GIVEN)]
        alone = F.coalesce(*(F.col("known")[F.concat(F.lit(f"{kind}:"), mention)] for kind in kinds), mention)
        return F.when(mention.rlike(f"^{_NAME}$") & ~mention.rlike(f"^(?:{_ANY})$"), alone).otherwise(F.concat_ws(" ", titled, F.transform(parts, name)))

    old = F.regexp_extract_all("text", F.lit(_ANY_OR_NAME), F.lit(0))
    joined = docs.select("doc_id", "text", row.alias("row")).join(by_row, "row", "left")
    joined = joined.withColumn("new", F.when(F.col("known").isNotNull(), F.transform(old, renewed)))
    pieces = F.zip_with(F.split("text", _ANY_OR_NAME, -1), "new", lambda kept, new: F.concat(kept, F.coalesce(new, F.lit(""))))
    text = F.when(F.col("known").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    changed = F.size(F.filter(F.zip_with(old, "new", lambda a, b: a != b), lambda differs: differs))
    return joined.select("doc_id", text.alias("text"), F.when(F.col("known").isNull(), 0).otherwise(changed).alias("n_replaced"))
