"""Replacement of personal data by keyed surrogates of the same kind and form.

The same entity gets the same surrogate wherever it stands, in whatever notation; different entities
never share one, and no surrogate equals an entity of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circadia.llm.tables import text_table
from circadia.session import materialize

EMAIL = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
PHONE = r"(?<![0-9+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
CARD = r"(?<![0-9+])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9])"
#: Forms of address, by gender.
MALE = ("Mr", "Herr", "Monsieur", "Señor", "Господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа")
NAME = r"(?<!\p{L})(?:" + "|".join(MALE + FEMALE) + r")\.? \p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)?"
ANY = "|".join((EMAIL, PHONE, ADDRESS, CARD, NAME))

#: Given names that surrogates draw from, by gender and script, in the first LISTED draws; later ones are made up.
LISTED = 3
GIVEN = {
    ("m", "latin"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Leo", "Max", "Oscar", "Paul", "Victor"),
    ("f", "latin"): ("Alice", "Clara", "Diana", "Emma", "Eva", "Ida", "Julia", "Laura", "Maria", "Nina", "Sofia", "Vera"),
    ("m", "cyrillic"): ("Антон", "Борис", "Виктор", "Денис", "Иван", "Олег", "Павел", "Роман"),
    ("f", "cyrillic"): ("Алла", "Анна", "Вера", "Дарья", "Ирина", "Мария", "Нина", "Ольга"),
}
SYLLABLES = {"latin": ("ba", "den", "fer", "gol", "kar", "lin", "mon", "nor", "pel", "ros", "san", "tor", "val", "win", "zan", "mar"), "cyrillic": ("ба", "ве", "гор", "дан", "жу", "кол", "лен", "мар", "нов", "пет", "рос", "сан", "тол", "фед", "хар", "чен")}
_LETTERS = {"[a-z]": "abcdefghijklmnopqrstuvwxyz", "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"\\p{IsCyrillic}": "абвгдежзийклмнопрстуфхцчшщэюя", r"\\p{Lu}": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"\\p{L}": "abcdefghijklmnopqrstuvwxyz"}


def _sql_list(values: tuple[str, ...]) -> str:
    return "array(" + ", ".join(f"'{v}'" for v in values) + ")"


def _byte(position: str) -> str:
    """A keyed pseudo-random number from 0 to 255 for a position in an entity."""
    return f"cast(conv(substring(stream, 1 + 2 * (({position}) % 64), 2), 16, 10) as int)"


def kind_of(entity: Column) -> Column:
    return (
        F.when(entity.contains("@"), "email")
        .when(entity.startswith("+"), "phone")
        .when(entity.rlike(r"^[0-9.]+$") & entity.contains("."), "address")
        .when(entity.rlike("^[0-9]"), "card")
        .otherwise("name")
    )


def identity_of(kind: Column, entity: Column) -> Column:
    """What stays the same between two notations of one entity: digits, a folded address, or a family name."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    return F.when(kind.isin("phone", "card"), digits).when(kind == "name", F.lower(F.element_at(F.split(entity, " "), -1))).otherwise(F.lower(entity))


def _disguised(value: str) -> str:
    """SQL that replaces each letter and digit by a keyed one of the same kind, case and script."""
    cases = " ".join(f"when c rlike '{pattern}' then substring('{letters}', 1 + {_byte('i')} % {len(letters)}, 1)" for pattern, letters in _LETTERS.items())
    return f"array_join(transform(split({value}, ''), (c, i) -> case when c rlike '[0-9]' then cast({_byte('i')} % 10 as string) {cases} else c end), '')"


def _renumbered(identity: str) -> str:
    """SQL for new digits; the first one, a card's network or a country code, stays."""
    return f"array_join(transform(split({identity}, ''), (c, i) -> if(i = 0, c, cast({_byte('i')} % 10 as string))), '')"


#: Sum of a card number's digits by the check rule, for all but the last digit of 16.
_CHECK_SUM = "aggregate(sequence(1, 15), 0, (s, i) -> s + if(i % 2 = 1, int(2 * int(substring(made, i, 1)) / 10) + (2 * int(substring(made, i, 1))) % 10, int(substring(made, i, 1))))"


def surrogate_identities(entities: DataFrame, key: str) -> DataFrame:
    """(kind, identity, made) with one new identity for each (kind, identity), all different.

    Where two entities draw the same identity, or one draws an identity that the corpus holds, the
    smallest owner keeps a free one and the rest draw again, from longer names each time.
    """
    waiting = materialize(entities.select("kind", "identity").distinct())
    real = waiting.select("kind", F.col("identity").alias("made"))
    settled, attempt = None, 0
    while attempt == 0 or not waiting.isEmpty():
        drawn = waiting.withColumn("stream", F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "identity", F.lit(str(attempt))), 512))
        script = "if(identity rlike '\\\\p{IsCyrillic}', 'cyrillic', 'latin')"
        surname = " ".join(f"when '{s}' then concat({', '.join(f'{_sql_list(v)}[{_byte(str(i))} % {len(v)}]' for i in range(4 + min(attempt, 20)))})" for s, v in SYLLABLES.items())
        octets = f"array_join(transform(split(identity, '[.]'), (c, i) -> cast(1 + {_byte('i')} % 254 as string)), '.')"
        tail = "regexp_extract(identity, '[.][^.]+$', 0)"
        given = " ".join(f"when kind like 'given {sex} {script} %' then lower({_sql_list(v)}[{_byte('0')} % {len(v)}])" for (sex, script), v in GIVEN.items())
        made = f"""case if(kind like 'given %', 'name', kind)
            when 'email' then concat('{"x" * max(0, attempt - 8)}', {_disguised(f"substring(identity, 1, length(identity) - length({tail}))")}, {tail})
            when 'address' then {octets}
            when 'name' then case {script} {surname} end
            else {_renumbered('identity')} end"""
        made = f"case {given} else {made} end" if attempt < LISTED else made
        drawn = drawn.withColumn("made", F.expr(made))
        drawn = drawn.withColumn("made", F.expr(f"if(kind = 'card', concat(substring(made, 1, 15), (10 - {_CHECK_SUM} % 10) % 10), made)"))
        free = drawn.join(real, ["kind", "made"], "left_anti")
        free = free if settled is None else free.join(settled, ["kind", "made"], "left_anti")
        won = free.groupBy("kind", "made").agg(F.min("identity").alias("identity")).select("kind", "identity", "made")
        settled = materialize(won if settled is None else settled.unionByName(won))
        waiting = materialize(waiting.join(settled, ["kind", "identity"], "left_anti"))
        attempt += 1
    return settled


def with_given_names(forms: DataFrame) -> DataFrame:
    """``forms`` with given_kind and given, which set apart the people of one family name, gender and script."""
    words = F.split("entity", " ")
    gender = F.when(F.regexp_replace(words[0], "[.]", "").isin(*MALE), "m").otherwise("f")
    script = F.when(F.col("entity").rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    named = (F.col("kind") == "name") & (F.size(words) > 2)
    return forms.withColumn("given_kind", F.when(named, F.concat_ws(" ", F.lit("given"), gender, script, "identity"))).withColumn("given", F.when(named, F.lower(words[1])))


def _cased(made: str, like: Column) -> Column:
    """A name in capitals if ``like`` is, else with a capital first letter."""
    return F.when(like == F.upper(like), F.upper(made)).otherwise(F.concat(F.upper(F.substring(made, 1, 1)), F.expr(f"substring({made}, 2)")))


def rendered(forms: DataFrame) -> DataFrame:
    """(entity, surrogate): each notation of an entity, written with its new identity."""
    digit = "substring(made, length(regexp_replace(substring(entity, 1, i + 1), '[^0-9]', '')), 1)"
    redone = f"array_join(transform(split(entity, ''), (c, i) -> if(c rlike '[0-9]', {digit}, c)), '')"
    words = F.split("entity", " ")
    name = F.concat_ws(" ", words[0], F.when(F.col("made_given").isNotNull(), _cased("made_given", words[1])), _cased("made", F.element_at(words, -1)))
    shown = F.when(F.col("kind") == "name", name).when(F.col("kind").isin("phone", "card"), F.expr(redone)).otherwise(F.col("made"))
    return forms.select("entity", shown.alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``replaced``, the number of replacements.

    Finds mail addresses, international phone numbers, IPv4 addresses, 16-digit card numbers and names
    after a form of address. Missing and empty texts stay as they are, with 0 replacements. Rows that
    repeat doc_id and text are treated alike.
    """
    rows = docs.drop("replaced").withColumn("_row", F.xxhash64("doc_id", "text"))
    found = materialize(rows.select("_row", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))).alias("entity")))
    forms = found.select("entity").distinct().withColumn("kind", kind_of(F.col("entity")))
    forms = materialize(with_given_names(forms.withColumn("identity", identity_of(F.col("kind"), F.col("entity")))))
    people = forms.where("given is not null").select(F.col("given_kind").alias("kind"), F.col("given").alias("identity"))
    made = surrogate_identities(forms.select("kind", "identity").unionByName(people), key)
    surrogates = rendered(forms.join(made, ["kind", "identity"]).join(made.toDF("given_kind", "given", "made_given"), ["given_kind", "given"], "left"))
    changes = found.join(surrogates, "entity").groupBy("_row").agg(F.map_from_entries(F.collect_set(F.struct("entity", "surrogate"))).alias("_new"))
    joined = rows.join(changes, "_row", "left")
    parts = joined.withColumn("_old", F.when(F.col("_new").isNotNull(), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))))
    parts = parts.withColumn("_between", F.when(F.col("_new").isNotNull(), F.split("text", ANY, -1)))
    text = F.expr("if(_new is null, text, concat(array_join(transform(_old, (e, i) -> concat(_between[i], _new[e])), ''), element_at(_between, -1)))")
    count = F.when(F.col("_new").isNull(), 0).otherwise(F.size("_old"))
    return parts.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "replaced"], count.alias("replaced"))


def documents_with_surrogates(spark: SparkSession, tables: str, key: str = "surrogates") -> DataFrame:
    """All documents with their personal data replaced. Keep a key of your own secret to prevent guessing."""
    return replace_personal_data(text_table(spark, tables, "documents").select("doc_id", "text"), key)
