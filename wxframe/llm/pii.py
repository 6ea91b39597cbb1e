"""Personal data replaced by surrogates.

E-mail addresses, phone numbers, network addresses, card and account numbers,
secrets and names of people are found by pattern. Each gets a surrogate from a
keyed hash of its value, so the same person or number reads the same
everywhere. Surrogates keep the format: digits stay digits, letters stay letters
of the same case, given names match the title's gender, and names the script they are
written in.

A name is found behind a title. Its words are then replaced wherever else they
stand in the document, each by a surrogate of its own: whoever is "Mr Ian Reed"
first and "Reed" or "Ian" later stays one person, and all people called Reed keep
a common surname.

Different values must not end up alike, nor meet a value that really occurs:
all distinct values are checked against each other, and those that collide
draw again until none does.

DataFrame functions only.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm.columns import free_name, with_value
from wxframe.session import checkpoint_root

MAX_BROADCAST_ROWS = 100_000

_EMAIL = r"(?<![\w.+-])[\w.+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
_ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"
_HEX = "[0-9A-Fa-f]"
# IPv6, also shortened by "::" (then with a digit, unlike a::b in code), and hardware addresses.
_LONG_ADDRESS = (
    rf"(?<![\w:.])(?:(?:{_HEX}{{1,4}}:){{7}}{_HEX}{{1,4}}|(?:{_HEX}{{2}}[:-]){{5}}{_HEX}{{2}}|"
    rf"(?=[A-Fa-f:]*[0-9])(?:{_HEX}{{1,4}}(?::{_HEX}{{1,4}}){{0,6}})?::(?:{_HEX}{{1,4}}(?::{_HEX}{{1,4}}){{0,6}})?)(?![\w:])"
)
_SECRET = r"(?<![A-Za-z0-9])(?:(?:sk|pk|ghp|gho|AKIA|xox[bp])[-_]?[A-Za-z0-9]{16,}|[0-9a-f]{32,}|[0-9A-F]{32,})(?![A-Za-z0-9])"
# International, or local as (212) 555-0147 and 212-555-0147.
_PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})(?!\d)"
_NUMBER = r"(?<!\w)(?:\d{3}-\d{2}-\d{4}|\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7})(?!\w)"
_MALE = "Mr|Sir|Herr|Monsieur|Señor|Г-н"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Г-жа"
_TITLE = rf"(?:{_MALE}|{_FEMALE}|Dr|Prof|Professor)\.? "
# Reed, McDonald, O'Brien; several joined by hyphens, with initials and particles.
_NAME = rf"(?!{_TITLE})\p{{Lu}}(?:[\p{{L}}\p{{M}}]+|(?=['’]\p{{Lu}}))(?:['’]\p{{Lu}}[\p{{L}}\p{{M}}]+)*"
_INITIAL = r"\p{Lu}\."
_PARTICLES = "van|von|der|den|de|del|della|di|da|dos|du|la|le|al|bin|ibn|ten|ter|zu"
_PART = rf"(?:{_INITIAL} ?)*(?:(?:{_PARTICLES}) ){{0,3}}{_NAME}(?:-{_NAME})*"
_PERSON = rf"(?<![\p{{L}}\p{{N}}])(?:{_TITLE})+{_PART}(?: {_PART}){{0,2}}"
PATTERN = "|".join((_EMAIL, _SECRET, _LONG_ADDRESS, _ADDRESS, _PHONE, _NUMBER))
# A text without any of these holds no entity; cheaper than the full patterns.
_TITLED = rf"{_TITLE}(?:(?:{_PARTICLES}) )?\p{{Lu}}"
_HINT = rf"[0-9@]|{_TITLED}|[A-Fa-f]{{32}}|(?:sk|pk|ghp|gho|AKIA|xox[bp])[-_]?[A-Za-z]{{16}}"

_SYLLABLES = {
    "latin": "ba be bo da de do ka ke ko la le lo ma mi ro sa".split(),
    "cyrillic": "ба бе бо да де до ка ке ко ла ле ло ма ми ро са".split(),
    "greek": "βα βε βο δα δε δο κα κε κο λα λε λο μα μι ρο σα".split(),
}
# Last letters of given names by gender; surnames end in a syllable.
_ENDINGS = {
    "latin": {"m": "n r s k".split(), "f": "na ria lia nia".split()},
    "cyrillic": {"m": "н р м к".split(), "f": "на рия лия ня".split()},
    "greek": {"m": "νος ρης κος λης".split(), "f": "να ρία λία νη".split()},
}
_CAPITALS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")
KEY_SETTING = "spark.wxframe.surrogateKey"


def configured_key(spark: SparkSession) -> str:
    """The secret key of the session setting KEY_SETTING. Without it a random one is
    drawn, so surrogates agree within a run but not between runs."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def _all(text: Column, pattern: str | Column) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern) if isinstance(pattern, str) else pattern, F.lit(0))


def _names(text: Column) -> Column:
    """(word, kind) of the words of all titled names, in lower case, each once.
    Kind is m or f for a given name, s for a surname, i for an initial."""

    def words(person: Column) -> Column:
        title = F.regexp_extract(person, rf"^(?:{_TITLE})+", 0)
        rest = F.substring(person, F.length(title) + 1, F.length(person))
        surname = _all(F.element_at(F.split(rest, " "), -1), _NAME)

        def kind(word: Column) -> Column:
            female = title.rlike(rf"(?:^| )(?:{_FEMALE})\.? ") | (~title.rlike(rf"(?:^| )(?:{_MALE})\.? ") & word.rlike("(?:[aeаяαη]|ie)$"))
            return F.when(word.endswith("."), "i").when(F.array_contains(surname, word), "s").when(female, "f").otherwise("m")

        return F.transform(_all(rest, rf"{_INITIAL}|{_NAME}"), lambda w: F.struct(F.translate(F.lower(w), "’", "'").alias("word"), kind(w).alias("kind")))

    found = F.when(text.rlike(_TITLED), F.flatten(F.transform(_all(text, _PERSON), words)))
    # Of one word's kinds the last in order, so that a surname stays one.
    once = lambda names: F.filter(names, lambda n, i: ~F.get(names, i + 1)["word"].eqNullSafe(n["word"]))
    return with_value(F.array_sort(F.array_distinct(F.coalesce(found, F.array().cast("array<struct<word:string,kind:string>>")))), once)


def _value(name: Column) -> Column:
    """How a word of a name is listed among the entities."""
    return F.concat(F.lit("⟨"), name["kind"], F.lit("⟩"), name["word"])


def entities(text: Column) -> Column:
    """The distinct entities of a text, words of names marked as such; an empty
    list for NULL. Initials are left out, as they have no values of their own."""
    found = F.when(text.rlike(_HINT), F.array_union(_all(text, PATTERN), F.transform(F.filter(_names(text), lambda n: n["kind"] != "i"), _value)))
    return F.coalesce(found, F.array().cast("array<string>"))


def _hash(*parts: Column) -> Column:
    """128 hexadecimal digits."""
    return F.sha2(F.concat_ws("\x00", *parts), 512)


def _drawn(digits: Column, at: Column | int, below: int) -> Column:
    """A number below ``below`` from three of the hexadecimal digits."""
    start = (F.lit(at) if isinstance(at, int) else at) * 3 % 125 + 1
    return (F.conv(F.substring(digits, start, F.lit(3)), 16, 10).cast("int") % below).cast("int")


def _same_format(value: Column, digits: Column) -> Column:
    """Letters and digits of ``value`` redrawn; hexadecimal stays hexadecimal,
    a phone's country code and an address's last domain label stay."""
    fixed = F.length(F.regexp_extract(value, r"^\+\d{1,3}", 0))
    tail = F.length(value) - F.length(F.regexp_extract(value, r"@.*(\.[^.]*)$", 1))
    letters = F.when(value.rlike("^[0-9a-fA-F:-]+$"), 6).otherwise(26)

    def redraw(c: Column, i: Column) -> Column:
        number = (F.conv(F.substring(digits, i * 3 % 125 + 1, F.lit(3)), 16, 10).cast("int") + F.floor(i / 41)).cast("int")
        return (
            F.when((i < fixed) | (i >= tail), c)
            .when(c.rlike("[0-9]"), (number % 10).cast("string"))
            .when(c.rlike("[a-z]"), F.char(97 + number % letters))
            .when(c.rlike("[A-Z]"), F.char(65 + number % letters))
            .when(c.rlike(r"\p{L}"), F.char(97 + number % 26))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), redraw), "")


def _address(digits: Column) -> Column:
    return F.concat_ws(".", *[(_drawn(digits, k, 223 if k == 0 else 254) + 1).cast("string") for k in range(4)])


def _name(value: Column, digits: Column, attempt: Column) -> Column:
    """A name of the kind and script of ``value``, in lower case. Every further
    draw makes it a syllable longer, so names never run out."""
    kind, word = F.substring(value, 2, 1), F.substring(value, F.lit(4), F.length(value))
    script = F.when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").when(word.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    pick = lambda options, at: F.get(F.array(*map(F.lit, options)), _drawn(digits, at, len(options)))
    size = F.when(kind == "s", 4).otherwise(2) + F.least(attempt, F.lit(30))
    by_script = lambda choose: F.coalesce(*[F.when(script == name, choose(name)) for name in _SYLLABLES])
    start = F.transform(F.sequence(F.lit(1), size), lambda k: by_script(lambda name: pick(_SYLLABLES[name], k)))
    ending = by_script(lambda name: F.when(kind == "m", pick(_ENDINGS[name]["m"], 0)).when(kind == "f", pick(_ENDINGS[name]["f"], 0)).otherwise(""))
    return F.concat(F.array_join(start, ""), ending)


def _initial(word: Column, key: str) -> Column:
    """Another letter of the same alphabet, a different one for each."""
    turned = []
    for letters in _CAPITALS:
        by = 1 + int(hashlib.sha256(f"{key}/{letters}".encode()).hexdigest(), 16) % (len(letters) - 1)
        turned.append(letters[by:] + letters[:by])
    return F.translate(word, "".join(_CAPITALS), "".join(turned))


def surrogate(value: Column, key: str, attempt: Column) -> Column:
    """The replacement of one entity at its ``attempt``-th draw."""
    secret, count = F.lit(key), attempt.cast("string")
    # Short formats can run out of free values; after some draws they grow.
    more = F.greatest(attempt - 4, F.lit(0))
    longer = F.when(value.contains("@"), F.concat(F.repeat(F.left(value, F.lit(1)), more), value)).otherwise(F.concat(value, F.repeat(F.right(value, F.lit(1)), more)))
    return (
        F.when(value.rlike("^⟨[mfs]⟩"), with_value(_hash(secret, value, count), lambda digits: _name(value, digits, attempt)))
        .when(value.rlike(rf"^(?:{_ADDRESS})$"), _address(_hash(secret, value, count)))
        .otherwise(with_value(_hash(secret, value, count), lambda digits: _same_format(longer, digits)))
    )


def redrawn(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """(value, attempt) of the distinct entities whose first surrogate collides
    with another one or with a real value; few, as surrogates are drawn from
    large ranges."""
    values = docs.select(F.explode(entities(F.col(text_col))).alias("value")).distinct().withColumn("attempt", F.lit(0)).checkpoint()
    moved = None
    while True:
        drawn = values.withColumn("drawn", surrogate(F.col("value"), key, F.col("attempt")))
        # Of values with one surrogate the smallest keeps it; none keeps a real value.
        claims = drawn.groupBy("drawn").agg(F.min("value").alias("owner"), F.count("*").alias("n"))
        real = values.select(F.regexp_replace("value", "^⟨[mfs]⟩", "").alias("drawn"), F.lit(True).alias("real")).distinct()
        clash = claims.join(real, "drawn", "left").where("n > 1 or real").withColumn("owner", F.when(F.col("real"), None).otherwise(F.col("owner")))
        again = drawn.join(clash, "drawn").where("not (value <=> owner)").select("value", (F.col("attempt") + 1).alias("next")).checkpoint()
        if again.isEmpty():
            return moved if moved is not None else values.limit(0)
        values = values.join(again, "value", "left").select("value", F.coalesce("next", "attempt").alias("attempt")).checkpoint()
        moved = values.where("attempt > 0")


def anonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text_col`` replaced; all columns stay.

    The same secret ``key`` gives the same surrogates; who has it can undo them.
    NULL and empty texts stay as they are, repeated rows stay repeated, an empty
    table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    moved = redrawn(docs, key, text_col)
    text, rows = F.col(text_col), moved.count()
    attempts, redraws = F.create_map().cast("map<string,int>"), free_name(docs)
    if rows:
        mine = docs.select(F.col(id_col).alias(f"{redraws}_id"), F.explode(entities(text)).alias("value")).distinct()
        mine = mine.join(F.broadcast(moved) if rows <= MAX_BROADCAST_ROWS else moved, "value")
        maps = mine.groupBy(f"{redraws}_id").agg(F.map_from_entries(F.collect_list(F.struct("value", "attempt"))).alias(redraws))
        docs = docs.join(maps, F.col(id_col).eqNullSafe(F.col(f"{redraws}_id")), "left")
        attempts = F.coalesce(redraws, attempts)

    def rewritten(parts: Column) -> Column:
        def draw(found: Column) -> Column:
            word = F.translate(F.lower(found), "’", "'")
            kind = F.try_element_at(parts["kinds"], word)
            value = F.when(kind.isNull(), found).otherwise(F.concat(F.lit("⟨"), kind, F.lit("⟩"), word))
            drawn = surrogate(value, key, F.coalesce(F.try_element_at(parts["attempts"], value), F.lit(0)))
            capital = F.when((F.length(found) > 1) & (found == F.upper(found)), F.upper(drawn)).otherwise(F.initcap(drawn))
            return F.when(kind == "i", _initial(found, key)).when(kind.isNotNull(), capital).otherwise(drawn)

        return F.array_join(F.zip_with(parts["between"], parts["found"], lambda b, v: F.concat(b, F.when(v.isNull(), "").otherwise(draw(v)))), "")

    def cut_up(names: Column) -> Column:
        # A name's words in any later spelling that starts with a capital.
        rest = lambda w: F.regexp_replace(F.substring(w, F.lit(2), F.length(w)), "'", "['’]")
        anywhere = F.transform(names, lambda n: F.concat(F.upper(F.left(n["word"], F.lit(1))), F.when(n["kind"] == "i", r"\.").otherwise(F.concat(F.lit("(?iu:"), rest(n["word"]), F.lit(r")(?![\p{L}\p{N}])")))))
        pattern = F.when(F.size(names) == 0, PATTERN).otherwise(F.concat(F.lit(PATTERN + r"|(?<![\p{L}\p{N}])(?:"), F.array_join(anywhere, "|"), F.lit(")")))
        fields = lambda p: F.struct(F.split(text, p, -1).alias("between"), _all(text, p).alias("found"), attempts.alias("attempts"), F.map_from_entries(names).alias("kinds"))
        return with_value(pattern, fields)

    new = with_value(with_value(_names(text), cut_up), rewritten)
    return docs.withColumn(text_col, F.when(text.rlike(_HINT), new).otherwise(text)).drop(redraws, f"{redraws}_id")
