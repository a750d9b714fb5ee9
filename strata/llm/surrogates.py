"""Personal data in text replaced by keyed surrogates of the same form.

Detected are e-mail addresses, phone, card and social security numbers, IBANs, IP addresses,
access keys, assigned passwords and tokens, and persons named with a title.  The words of such
a name are replaced wherever they recur in the same document, with a title or not.  A surrogate
changes letters and digits by a digest of the value and a secret key: vowels become vowels,
consonants consonants and digits digits, in the same case and script; letters of rarer scripts
become Latin ones, and symbols of a secret other symbols.  Titles and the last letter of each
name stay, which carry the gender; so do country codes, key prefixes and the first digit of a
card.  Long numbers that fail the checksum of cards are no cards and stay; surrogates of cards and
IBANs have a valid checksum.

The same value gets the same surrogate everywhere, and each word of a name has its own, so that
"Mr. John Brown" and "Mr. Brown" still agree.  Different values get different surrogates:
where two meet, or one equals a value of the input, it is drawn again, and gets longer when
the short forms run out.

Everything is built-in expressions; no Python runs on the executors.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir, work_dir

_TITLE = (r"(?:(?:(?:M(?:rs?|s|x|me|lle|ister|iss)|MRS?|MS|D(?:r|ra|ott)|DR|Prof|PROF|Profa|Herrn?|Frau|Fräulein|Sr|Sra|Srta|Sir|Dame|"
          r"Lord|Lady|Rev|Don|Doña|Professor|Professeur|[Mm]onsieur|[Mm]adame|[Mm]ademoiselle|[Ss]eñor(?:a|ita)?|"
          r"[Dd]o[ck]tora?|[Dd]octeur)\b(?:\.\s?|\s)|M\.\s))")
_SECRET = r"(?i:password|passwd|pwd|secret|token|api_?key)\s?[=:]\s?[\"']?"
_CARD = r"\d{4}[ -]\d{6}[ -]\d{5}(?!\d)|\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

#: What is searched for besides names, in order of precedence.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": _SECRET + r"[^\s\"',;]{6,}",
    "access_key": r"(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])",
    "iban": r"[A-Z]{2}\d{2}(?=(?: ?(?:[A-Z]{1,6} ?)?\d){8})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
    "ipv6": r"(?=[0-9A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6}"
            r"|(?:[0-9A-Fa-f]{1,4}:){1,7}:)(?![0-9A-Za-z:])",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
             r"|\d{3}[ .-]\d{3}[ .-]\d{4}(?![ -]?\d)|0\d(?:[ .-]\d{2}){4}(?![ .-]?\d)"
             r"|0\d{2,4}(?:[ /-]\d{5,8}|[ -]\d{3,4}[ -]\d{3,4})(?![ -]?\d)",
    "ip": rf"(?:{_OCTET}\.){{3}}{_OCTET}(?![\d]|\.\d)",
    "number": r"\d{3}-\d{2}-\d{4}(?!\d)",
    "card": _CARD,
}
#: Matches start where no letter or digit stands before; the look-ahead skips most places at once.
ANY = (r"(?=[0-9A-Za-z(+._%-])(?<![\p{L}\d])(?:" + "|".join(PATTERNS.values()) + ")")

#: One word of a name as it is replaced, and the names after a title, with initials and particles.
WORD = r"\p{Lu}[\p{L}\p{M}]+"
_FAMILY = rf"(?:\p{{Lu}}['’])?{WORD}(?:['’-][\p{{L}}\p{{M}}]+)*"
_BETWEEN = r"(?:(?:\p{Lu}\.|van|von|vom|zu|der|den|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn|y) ?\b){0,4}"
NAMES = rf"(?<![\p{{L}}\d]){_TITLE}+({_BETWEEN}{_FAMILY}(?: {_BETWEEN}{_FAMILY}){{0,3}})"
#: A text without any of these cannot hold a match.
HINT = r"[0-9@]|::|(?i:password|passwd|pwd|secret|token|api_?key)\s?[=:]|" + _TITLE

#: Leading part of a value that its surrogate keeps.
_KEPT = r"^(?:" + _SECRET + r"|\+\d{1,3}|AKIA|ASIA|[A-Z]{2}(?=\d{2}[ A-Z0-9]{11,}$)|\d(?=\d{3}(?:[ -]?\d){9,}$))"
#: Where the secret key is set: a setting of the session, or an environment variable.
KEY_SETTING, KEY_VARIABLE = "strata.surrogates.key", "STRATA_SURROGATE_KEY"
#: SQL: the digits of a card number, and the characters of an IBAN by their value.
_DIGITS = "regexp_replace({}, '[ -]', '')"
_VALUES = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Characters that may replace each other in hexadecimal secrets, and elsewhere.
HEX_ALPHABETS = ("0123456789", "abcdef", "ABCDEF")
_LETTERS = (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåæèéêëìíîïòóôõöøœùúûü", "çćčďđğłñńňřśšşťýźżž",
    "аеёиоуыэюяіїє", "бвгґджзйклмнпрстфхцчшщ", "αάεέηήιίοόυύωώ", "βγδζθκλμνξπρστφχψ",
)
ALPHABETS = ("0123456789", *_LETTERS, *(a.upper() for a in _LETTERS))
#: What replaces letters of no alphabet, and the symbols of a secret.
OTHER_CAPITALS, OTHER_LETTERS, SYMBOLS = "BCDFGHJKLMNPQRSTVWXYZ", "bcdfghjklmnpqrstvwxyz", "!#$%&()*+-./:<=>?@[]^_{|}~"


def secret_key(spark: SparkSession) -> str:
    """The key that was set for the session or its environment, or else a new one that lasts as long as the session.

    Surrogates of several sessions agree only if they share a key.
    """
    key = spark.conf.get(KEY_SETTING, None) or os.environ.get(KEY_VARIABLE) or secrets.token_hex(32)
    spark.conf.set(KEY_SETTING, key)
    return key


def _text(value: str) -> str:
    """A SQL string literal."""
    return "r'" + value + "'" if "'" not in value else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _kind() -> Column:
    out = F.when(F.lit(False), "")
    for kind, pattern in PATTERNS.items():
        out = out.when(F.col("value").rlike(f"^(?:{pattern})$"), kind)
    return out.otherwise("name")


def _changed(word: str, key: str, last: int = 0, among: tuple[str, ...] = ALPHABETS, symbols: bool = False) -> str:
    """SQL: ``word`` with each character but the last ``last`` replaced within its alphabet."""
    alphabets = ", ".join(_text(a) for a in among)
    digest = f"sha2(concat_ws('|', {_text(key)}, kind, attempt, {word}), 512)"
    shift = f"cast(conv(substring({digest}, 1 + (i * 2) % 126, 2), 16, 10) as int)"
    other = (f"case when x rlike r'\\p{{Lu}}' then '{OTHER_CAPITALS}' when x rlike r'[\\p{{L}}\\p{{N}}]' then '{OTHER_LETTERS}' "
             f"else {_text(SYMBOLS) if symbols else 'x'} end")
    found = f"coalesce(get(filter(array({alphabets}), a -> instr(a, x) > 0), 0), {other})"
    return (f"array_join(transform(regexp_extract_all({word}, '(?s).', 0), (x, i) -> if(i >= length({word}) - {last}, x, "
            f"element_at(transform(array({found}), a -> "
            f"substring(a, 1 + pmod(instr(a, x) - 1 + {shift}, length(a)), 1)), 1))), '')")


def _draw(values: DataFrame, key: str) -> DataFrame:
    """Add the surrogate of each value for its number of attempts.

    Later attempts add characters, so that short values never run out of surrogates.
    """
    kept = values.withColumn("kept", F.expr(f"regexp_extract(value, {_text(_KEPT)}, 0)"))
    # A full stop or bracket after a secret belongs to the sentence.
    kept = kept.withColumn("tail", F.expr(r"if(kind = 'secret', regexp_extract(value, r'(?<=[\p{L}\p{N}])[.)\]}]+$', 0), '')"))
    kept = kept.withColumn("body", F.expr("substring(value, length(kept) + 1, length(value) - length(kept) - length(tail))"))
    digest = f"sha2(concat_ws('|', {_text(key)}, attempt, value), 256)"
    octets = ", ".join(f"conv(substring({digest}, {i}, 2), 16, 10)" for i in (1, 3, 5))
    groups = ", ".join(f"substring({digest}, {i}, 4)" for i in range(1, 25, 4))
    kept = kept.withColumn("body", F.expr(
        "if(kind = 'name', concat(left(body, length(body) - 1), repeat(if(body = upper(body), left(body, 1), lower(left(body, 1))), "
        "attempt div 2), right(body, 1)), concat(body, repeat('0', attempt div 2)))"))
    drawn = kept.withColumn("surrogate", F.expr(
        f"case when kind = 'ip' and attempt < 4 then concat_ws('.', '10', {octets}) "
        f"when kind in ('ip', 'ipv6') then concat_ws(':', '2001', 'db8', {groups}) "
        f"when kind = 'name' then {_changed('body', key, 1)} "
        f"when kind = 'email' then concat({_changed('body', key)}, '.example') "
        f"when body rlike '^[0-9a-fA-F]+$' then concat(kept, {_changed('body', key, among=HEX_ALPHABETS)}, tail) "
        f"when kind = 'secret' then concat(kept, {_changed('body', key, symbols=True)}, tail) "
        f"else concat(kept, {_changed('body', key)}) end")).drop("kept", "body", "tail")
    start = "left(surrogate, length(surrogate) - 1)"
    number = "concat(substring(replace(surrogate, ' ', ''), 5), left(surrogate, 2), '00')"
    rest = (f"aggregate(regexp_extract_all({number}, '.', 0), 0, "
            f"(m, c) -> (m * if(c <= '9', 10, 100) + instr('{_VALUES}', c) - 1) % 97)")
    return drawn.withColumn("surrogate", F.expr(
        f"case when kind = 'card' then concat({start}, element_at(filter(sequence(0, 9), "
        f"d -> luhn_check(concat({_DIGITS.format(start)}, d))), 1)) "
        f"when kind = 'iban' then concat(left(surrogate, 2), lpad(98 - {rest}, 2, '0'), substring(surrogate, 5)) "
        "else surrogate end"))


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value, kind, attempt, surrogate`` for distinct values; no two share a surrogate.

    Of values that meet, the first in order keeps its surrogate and the others are drawn again
    with the next attempt, until all differ from each other and from every value.
    """
    ensure_checkpoint_dir(values.sparkSession)
    drawn = _draw(values.withColumn("kind", _kind()).withColumn("attempt", F.lit(0)), key).checkpoint()
    while True:
        first = (drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "value")).alias("first"), F.count(F.lit(1)).alias("n"))
                 .filter("n > 1"))
        met = (drawn.join(first, "surrogate").filter("value <> first.value").select("value").unionByName(
            drawn.join(drawn.select(F.col("value").alias("surrogate")), "surrogate", "left_semi").select("value")).distinct())
        met = met.checkpoint()
        if met.isEmpty():
            return drawn
        again = drawn.join(met, "value", "left_semi").withColumn("attempt", F.col("attempt") + 1).drop("surrogate")
        drawn = drawn.join(met, "value", "left_anti").unionByName(_draw(again, key)).checkpoint()


def replace_personal_data(documents: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text",
                          count_col: str | None = None) -> DataFrame:
    """The documents with surrogates in their text, and other columns as they were.

    Texts without personal data, null and empty ones included, stay as they are.  ``count_col``
    names an optional column for the number of replaced places, instead of any of that name.
    Repeated rows and rows that share an id are each treated by their own text.
    """
    spark = documents.sparkSession
    named = F.flatten(F.transform(F.regexp_extract_all(text_col, F.lit(NAMES), F.lit(1)),
                                  lambda name: F.regexp_extract_all(name, F.lit(rf"(?<![\p{{L}}\p{{M}}]){WORD}"), F.lit(0))))
    found = F.when(F.col(text_col).rlike(HINT), F.concat(F.regexp_extract_all(text_col, F.lit(ANY), F.lit(0)), named))
    folder = work_dir(spark, "surrogates")
    (documents.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_key"), found.alias("_found"))
     .filter(F.size("_found") > 0).write.parquet(f"{folder}/found"))
    places = spark.read.parquet(f"{folder}/found")
    each = places.select("_id", "_key", F.explode(F.array_distinct("_found")).alias("value")).distinct()
    each = each.filter(~F.col("value").rlike(f"^(?:{_CARD})$") | F.expr(f"luhn_check({_DIGITS.format('value')})"))
    given = assign_surrogates(each.select("value").distinct(), key).select("value", "surrogate")
    by_text = (each.join(given, "value").groupBy("_id", "_key")
               .agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_given"),
                    F.array_join(F.collect_list(F.when(F.col("value").rlike(f"^{WORD}$"), F.col("value"))), "|").alias("_words"))
               .withColumn("_words", F.when(F.col("_words") != "", F.concat(
                   F.lit(r"(?<![\p{L}\p{M}])(?:"), "_words", F.lit(r")(?![\p{L}\p{M}])")))))
    joined = documents.join(by_text, documents[id_col].eqNullSafe(by_text["_id"])
                            & (F.xxhash64(documents[text_col]) == by_text["_key"]), "left")
    text, surrogates, words = documents[text_col], by_text["_given"], by_text["_words"]

    def renewed_parts(part: Column, pattern: Column, gap: Callable[[Column], Column] = lambda between: between) -> Column:
        """``part`` with surrogates for what the pattern finds; ``gap`` is applied to the text between."""
        return F.array_join(F.flatten(F.zip_with(
            F.split(part, pattern, -1), F.regexp_extract_all(part, pattern, F.lit(0)),
            lambda between, value: F.array(gap(between), F.coalesce(F.element_at(surrogates, value), value, F.lit(""))))), "")

    def renewed_names(between: Column) -> Column:
        return F.when(words.isNull(), between).otherwise(renewed_parts(between, words))

    renewed = renewed_parts(text, F.lit(ANY), renewed_names)
    columns = [F.when(surrogates.isNull(), text).otherwise(renewed).alias(text_col) if c == text_col
               else documents[c] for c in documents.columns if c != count_col]
    if count_col:
        # Neighbouring words of a name are one place.
        names = F.concat(words, F.lit("(?:[ '’-]"), words, F.lit(")*"))
        in_gaps = F.aggregate(F.split(text, F.lit(ANY), -1), F.lit(0), lambda n, gap: n + F.regexp_count(gap, names))
        values = F.filter(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda value: F.map_contains_key(surrogates, value))
        places = F.size(values) + F.when(words.isNull(), 0).otherwise(in_gaps)
        columns.append(F.when(surrogates.isNull(), 0).otherwise(places).alias(count_col))
    return joined.select(*columns)


def surrogate_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and the number of replaced places."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    renewed = replace_personal_data(documents, key=secret_key(spark), count_col="n_replaced")
    return renewed.withColumn("n_chars", F.length("text").cast("long"))
