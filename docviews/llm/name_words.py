"""Word lists for detecting person names in English, German, French, Spanish, Russian, Greek and Chinese."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

NamePools = Mapping[tuple[str, str], Sequence[str]]

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """alice amelia anna barbara camille carmen charlotte claire elena elizabeth emily emma
        hannah isabel jane jennifer julia laura linda lucia margaret maria marie mary olivia patricia sarah
        sofia sophie susan""".split(),
    (
        "Latin",
        "male",
    ): """alexander andreas antonio carlos charles daniel david edward george hans henry jacques
        james javier john joseph juan klaus louis lucas michael miguel pablo paul peter pierre richard robert
        thomas william""".split(),
    (
        "Cyrillic",
        "female",
    ): "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    ("Greek", "female"): "άννα ελένη κατερίνα μαρία σοφία".split(),
    ("Greek", "male"): "γιάννης γιώργος δημήτρης κώστας νίκος".split(),
}

# Honorifics, by the gender they indicate. Only abbreviations may be followed by a full stop.
TITLES = {
    "female": "Mrs. Ms. Miss Frau Madame Mme. Mlle. Señora Sra. Госпожа госпожа Г-жа г-жа".split(),
    "male": "Mr. Herr Herrn Monsieur Señor Sr. Господин господин Г-н г-н".split(),
    "titled": "Dr. Prof. Professor".split(),
}

# Other context cues that can precede a name (case-insensitive): introductions, interpersonal verbs and location cues.
LEADING_CUES = {
    "introduced": "my name is, his name is, her name is, mein name ist, ich heiße, je m'appelle, me llamo, меня зовут",
    "verb": "met, told, asked, thanked, married, interviewed, said, says, according to, written by, signed by, dear",
    "place": "in, at, near, the, im, dans, en, в",
}

# Verbs whose subject is usually a person.
TRAILING_CUES = """said, says, met, wrote, told, asked, replied, explained, married, died, was born,
    sagte, schrieb, a dit, a écrit, dijo, escribió, сказал, сказала, написал, написала"""

# Particles that can appear within a name, and conjunctions that separate names in a list.
PARTICLES = "al, bin, da, de, de la, del, di, du, van, van der, von"
CONJUNCTIONS = "and, und, et, y, и"

# Words that mark the preceding name as a company, institution or location. Common surnames are excluded.
NON_PERSON_DESIGNATORS = """agency airport association avenue award boulevard bridge college committee company corp corporation
    council foundation gmbh hospital hotel inc institute library llc ltd ministry museum nations plc prize road
    school society square stadium station street theater theatre university""".split()

# Words that often start a sentence just before a name. They supplement Spark's stop words for the languages below.
SENTENCE_OPENERS = (
    "also finally however later meanwhile soon today tomorrow yesterday".split()
)
STOP_WORD_LANGUAGES = "english german french spanish russian".split()

# Chinese: the most common surnames, common given-name characters, and honorifics that follow a name.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁谢宋唐许韩邓冯曹彭曾肖田董潘袁蔡蒋余杜張劉陳楊黃趙吳孫鄭謝"
HAN_GIVEN = {
    "female": "芳娜秀英敏静丽艳娟霞玲婷雪慧",
    "male": "伟强磊军勇杰涛超刚斌鹏辉峰浩",
}
HAN_TITLES = {"female": "女士 小姐 太太".split(), "male": ["先生"]}


def split_phrases(phrases: str) -> list[str]:
    """Split a comma-separated string into phrases, stripping surrounding whitespace."""
    return [phrase.strip() for phrase in phrases.split(",")]
