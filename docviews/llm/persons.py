"""Corpus-driven person name detection using window functions, aggregations and joins.

1. A word is *common* (``is_ordinary``) if it often appears in lower case in the corpus. Other capitalised
   words that are adjacent within a sentence form a *run*.
2. A run that follows a title or an introduction is a person name. Given names and surnames are also learned
   from runs that occur with person verbs rather than location cues. Gender is inferred from titles.
3. Any multi-word run that contains a listed or learned name is also a person name, unless a designator
   such as "Inc" or "Bridge" marks it as another entity type.
4. Within a text, every capitalised occurrence of a word from a person name is a mention. Russian surnames
   in -ов or -ев are matched by stem across cases and genders, leaving their endings intact.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docviews.functions.literals import quoted, quoted_list
from docviews.llm import name_words
from docviews.llm.expressions import let
from docviews.llm.name_words import split_phrases
from docviews.operators.skew import salted_join
from docviews.storage import stage

# A word is common if it is in lower case in more than this fraction of the texts that contain it.
MAX_LOWER_CASE_SHARE = 0.15

# Minimum fraction of a word's runs that must have a cue for it to be learned as a name.
MIN_CUED_SHARE = 0.05

# Longer runs are treated as headings or lists. After a title, this many leading words still count as a name.
MAX_NAME_WORDS = 4

CONTEXT_BYTES = 48

_TITLES = "|".join(
    title.replace(".", r"\.?")
    for titles in name_words.TITLES.values()
    for title in titles
)
_CUES = {
    cue: [title.lower().rstrip(".") for title in titles]
    for cue, titles in name_words.TITLES.items()
}
_CUES |= {
    cue: split_phrases(phrases) for cue, phrases in name_words.LEADING_CUES.items()
}
_STRONG_CUES = quoted_list([*name_words.TITLES, "introduced"])

# I, V and X are excluded: they are sentence-final Roman numerals far more often than initials.
_INITIALS = r"(?:[\p{Lu}&&[^IVX]]\. ?){0,3}(?:\p{Lu}['’])?"

_CASE_ENDING = r"(?iu)(?<=\p{L}{2}[оеё]в)(?:[аеуы]|ой|ы[мх]|ыми)\z"


def _alternation_pattern(*phrases: str) -> str:
    return f"(?:{'|'.join(split_phrases(','.join(phrases)))})"


def _leading_cue_pattern(titles: str, phrases: str) -> str:
    return quoted(
        rf"(?<!\p{{L}})({titles}|(?iu:{phrases})) (?:{_alternation_pattern(name_words.PARTICLES)}[ -])?{_INITIALS}\z"
    )


class WordExpressions(NamedTuple):
    """SQL expressions for a capitalised word, its offset, any short ``gap`` from the previous one, and text bytes."""

    value: str
    start: str
    gap: str
    text_bytes: str

    def may_be_name(self) -> str:
        """SQL predicate: the word continues a run or has a strong cue. Texts with no such word can be skipped."""
        strong_cue = _leading_cue_pattern(
            _TITLES, _alternation_pattern(name_words.LEADING_CUES["introduced"])
        )
        return f"{self._joins_name} OR {self._before} RLIKE {strong_cue}"

    def features(self) -> str:
        """Return SQL for a struct of the word and its context features."""
        leading_cue = f"regexp_extract(before, {_leading_cue_pattern(_TITLES, _alternation_pattern(*name_words.LEADING_CUES.values()))})"
        cue_cases = " ".join(
            f"WHEN lead IN ({quoted_list(words)}) THEN '{cue}'"
            for cue, words in _CUES.items()
        )
        after = f"string(substring({self.text_bytes}, {self.start} + octet_length({self.value}) + 1, {CONTEXT_BYTES}))"
        fields = {
            "start": self.start,
            "value": self.value,
            "cue": let(
                f"CASE {cue_cases} END", lead=f"lower(replace({leading_cue}, '.'))"
            ),
            "joins_name": self._joins_name,
            "joins_list": _matches_pattern(
                self.gap,
                rf"\A(?:,|,? {_alternation_pattern(name_words.CONJUNCTIONS)}) \z",
            ),
            "opens_sentence": _matches_pattern("before", r"""(?:\A|[.!?:\n"“«]) ?\z"""),
            "has_verb": _matches_pattern(
                after,
                rf"\A {_alternation_pattern(name_words.TRAILING_CUES)}(?!\p{{L}})",
            ),
        }
        struct_args = ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        return let(f"named_struct({struct_args})", before=self._before)

    @property
    def _joins_name(self) -> str:
        return _matches_pattern(
            self.gap,
            rf"\A(?:-| (?:{_alternation_pattern(name_words.PARTICLES)}[ -])?{_INITIALS})\z",
        )

    @property
    def _before(self) -> str:
        size = f"least({self.start}, {CONTEXT_BYTES})"
        return (
            f"string(substring({self.text_bytes}, {self.start} - {size} + 1, {size}))"
        )


def _matches_pattern(text: str, pattern: str) -> str:
    return f"({text} RLIKE {quoted(pattern)}) IS TRUE"


def find_name_mentions(
    words: DataFrame, texts: DataFrame, given_names: Collection[str]
) -> DataFrame:
    """Return ``(text_key, start, value, canonical, style)`` for each person name mention.

    ``words`` holds the ``WordExpressions.features`` of deduplicated texts. Each word has one ``style`` across
    the corpus: "female" or "male" for a given name, "given" if titles do not indicate a gender, or "surname".
    """
    words = words.selectExpr("*", "lower(value) AS canonical")
    common_words = stage(
        _find_common_words(texts, stage(words.select("canonical").distinct()))
    )
    flagged_words = salted_join(words, common_words, ["canonical"], "left")
    runs = _assign_word_runs(
        flagged_words.withColumn(
            "is_listed", F.col("canonical").isin(list(given_names))
        )
    )
    stem = F.when(F.col("is_listed"), F.col("value")).otherwise(
        F.regexp_replace("value", _CASE_ENDING, "")
    )
    runs = stage(runs.withColumns({"value": stem, "canonical": F.lower(stem)}))

    is_known = "IF(is_given, is_learned_given, is_learned_surname) OR is_listed AND NOT is_last"
    in_person = f"is_sure OR has_several AND bool_or({is_known}) OVER (PARTITION BY text_key, run_no) AS in_person"
    # Common words are also capitalised at the start of a sentence, so require a verb cue in that position.
    can_stand_alone = "NOT (is_ordinary AND opens_sentence) OR has_verb"
    is_mention = f"in_person OR ({can_stand_alone}) AND bool_or(in_person) OVER (PARTITION BY text_key, canonical)"
    return (
        salted_join(runs, stage(_infer_name_roles(runs)), ["canonical"], like=words)
        .repartition("text_key")
        .selectExpr("*", in_person)
        .selectExpr("*", f"{is_mention} AS is_mention")
        .filter("is_mention")
        .select("text_key", "start", "value", "canonical", "style")
    )


def _find_common_words(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidates that often appear in lower case across all texts.

    Words inside email addresses and URLs are not counted, since even names are in lower case there.
    """
    word_pattern = quoted(r"(?<!\S)\p{LC}{2,40}+(?=[,.;:!?]?(?!\S))")
    words = texts.selectExpr(
        f"explode_outer(array_distinct(regexp_extract_all(text, {word_pattern}, 0))) AS word"
    )
    words = words.selectExpr("word", "lower(word) AS canonical")
    lower_case_shares = words.groupBy("canonical").agg(
        F.expr("avg(int(word = canonical)) AS share")
    )
    common_words = lower_case_shares.filter(f"share > {MAX_LOWER_CASE_SHARE}").join(
        candidates, "canonical"
    )
    return common_words.selectExpr("canonical", "true AS is_ordinary")


def _assign_word_runs(words: DataFrame) -> DataFrame:
    """Number the runs in each text and add run-level features to each word. Ineligible words form single-word runs."""
    stop_words = map(
        StopWordsRemover.loadDefaultStopWords, name_words.STOP_WORD_LANGUAGES
    )
    excluded = quoted_list(
        sorted(set(name_words.SENTENCE_OPENERS).union(*stop_words, *_CUES.values()))
    )
    is_usable = f"is_listed OR canonical NOT IN ({excluded}) AND (NOT is_ordinary OR (cue IN ({_STRONG_CUES})) IS TRUE)"

    over_text = "OVER (PARTITION BY text_key ORDER BY start)"
    # An unknown sentence-initial word before a listed given name is not part of that name.
    is_opener = (
        f"opens_sentence AND NOT is_listed AND (cue IN ({_STRONG_CUES})) IS NOT TRUE"
    )
    is_usable_pair = f"is_usable AND lag(is_usable, 1, false) {over_text}"
    continues_run = f"""{is_usable_pair} AND joins_name AND canonical != lag(canonical) {over_text}
        AND NOT (is_listed AND lag({is_opener}) {over_text})"""
    is_designated = f"lead(joins_name AND canonical IN ({quoted_list(name_words.NON_PERSON_DESIGNATORS)}), 1, false) {over_text}"
    over_run, over_list = (
        f"OVER (PARTITION BY text_key, {column})" for column in ("run_no", "list_no")
    )
    return (
        words.fillna({"is_ordinary": False})
        .selectExpr(
            "*", f"{is_usable} AS is_usable", f"{is_designated} AS is_designated"
        )
        .selectExpr(
            "*",
            f"NOT ({continues_run}) AS is_first",
            f"{is_usable_pair} AND joins_list AS is_listed_next",
        )
        .selectExpr(
            "*",
            f"count_if(is_first) {over_text} AS run_no",
            f"count_if(is_first AND NOT is_listed_next) {over_text} AS list_no",
            f"lead(is_first, 1, true) {over_text} AS is_last",
        )
        .selectExpr(
            "*",
            f"count(*) {over_run} BETWEEN 2 AND {MAX_NAME_WORDS} AND NOT any(is_designated) {over_run} AS has_several",
            f"max(IF(is_first AND is_usable, cue, NULL)) {over_run} AS run_cue",
            f"bool_or(has_verb OR cue <=> 'verb') {over_list} AS list_has_verb",
            "row_number() OVER (PARTITION BY text_key, run_no ORDER BY start) AS word_no",
        )
        .selectExpr(
            *(
                "text_key",
                "start",
                "value",
                "canonical",
                "run_no",
                "run_cue",
                "has_several",
                "is_last",
            ),
            *("is_listed", "is_ordinary", "opens_sentence", "has_verb"),
            f"(run_cue IN ({_STRONG_CUES}) AND word_no <= {MAX_NAME_WORDS}) IS TRUE AS is_sure",
            "is_sure OR has_several AND list_has_verb AND NOT run_cue <=> 'place' AS is_cued",
            "is_first AND (NOT is_last OR run_cue <=> 'introduced') AS is_given",
        )
    )


def _infer_name_roles(runs: DataFrame) -> DataFrame:
    """Infer from cue counts whether each candidate word is a given name or a surname, and assign its style."""

    def is_learned_sql(role_filter: str) -> str:
        n_cued = f"count_if(is_cued AND {role_filter})"
        return f"{n_cued} > count_if(run_cue = 'place') AND {n_cued} >= {MIN_CUED_SHARE} * count(*)"

    gender_score = "count_if(is_given AND run_cue = 'female') - count_if(is_given AND run_cue = 'male')"
    style = f"""CASE WHEN 2 * count_if(is_given) <= count(*) THEN 'surname'
        WHEN {gender_score} > 0 THEN 'female' WHEN {gender_score} < 0 THEN 'male' ELSE 'given' END"""
    return (
        runs.filter("is_sure OR has_several")
        .groupBy("canonical")
        .agg(
            F.expr(f"{is_learned_sql('is_given')} AS is_learned_given"),
            F.expr(f"{is_learned_sql('NOT is_given')} AS is_learned_surname"),
            F.expr(f"{style} AS style"),
        )
    )
