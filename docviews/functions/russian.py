"""Russian stop words and a single-regex implementation of the Snowball Russian stemmer."""

from __future__ import annotations

# The Snowball Russian stop word list.
STOP_WORDS = """
    и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по только ее мне
    было вот от меня еще нет о из ему теперь когда даже ну вдруг ли если уже или ни быть был него
    до вас нибудь опять уж вам ведь там потом себя ничего ей может они тут где есть надо ней для мы
    тебя их чем была сам чтоб без будто чего раз тоже себе под будет ж тогда кто этот того потому
    этого какой совсем ним здесь этом один почти мой тем чтобы нее сейчас были куда зачем всех
    никогда можно при наконец два об другой хоть после над больше тот через эти нас про всего них
    какая много разве три эту моя впрочем хорошо свою этой перед иногда лучше чуть том нельзя такой
    им более всегда конечно всю между
""".split()

# Ending classes from the published algorithm. "AFTER_A" endings match only after а or я.
_GERUND_AFTER_A = "в вши вшись"
_GERUND = "ив ивши ившись ыв ывши ывшись"
_ADJECTIVE = "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
_PARTICIPLE_AFTER_A = "ем нн вш ющ щ"
_PARTICIPLE = "ивш ывш ующ"
_REFLEXIVE = "ся сь"
_VERB_AFTER_A = "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно"
_VERB = "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены ить ыть ишь ую ю"
_NOUN = "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь ию ью ю ия ья я"
_SUPERLATIVE = "ейш ейше"
_DERIVATIONAL = "ост ость"

_VOWEL = "[аеиоуыэюя]"
_NON_VOWEL = "[^аеиоуыэюя]"

# Patterns the rest of the reversed word must match for an ending to be in region RV or R2.
_IN_RV = f".*{_VOWEL}"
_IN_R2 = f".*{_NON_VOWEL}{_VOWEL}.*{_NON_VOWEL}{_VOWEL}"


def _ending_pattern(
    endings: str, endings_after_a: str = "", region: str = _IN_RV
) -> str:
    """Build a regex that matches the longest ending of a class in a reversed word."""
    lookaheads = dict.fromkeys(endings.split(), "") | dict.fromkeys(
        endings_after_a.split(), f"(?=[ая]{region})"
    )
    alternatives = "|".join(
        ending[::-1] + lookaheads[ending]
        for ending in sorted(lookaheads, key=len, reverse=True)
    )
    return f"(?:(?:{alternatives})(?={region}))"


_ADJECTIVAL = (
    f"{_ending_pattern(_ADJECTIVE)}{_ending_pattern(_PARTICIPLE, _PARTICIPLE_AFTER_A)}?"
)
_INFLECTION = f"{_ending_pattern(_REFLEXIVE)}?(?:{_ADJECTIVAL}|{_ending_pattern(_VERB, _VERB_AFTER_A)}|{_ending_pattern(_NOUN)})?"

# Matches everything the algorithm's four steps strip from a word. It is applied to the reversed
# word so that each ending class is tried at only one position.
REVERSED_ENDINGS = (
    f"^(?:{_ending_pattern(_GERUND, _GERUND_AFTER_A)}|{_INFLECTION})"
    f"{_ending_pattern('и')}?"
    f"{_ending_pattern(_DERIVATIONAL, region=_IN_R2)}?"
    f"(?:{_ending_pattern('ь')}|{_ending_pattern(_SUPERLATIVE)}?{_ending_pattern('н', region=f'н{_IN_RV}')}?)"
)
