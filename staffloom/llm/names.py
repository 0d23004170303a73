"""Reference data on names and scripts, used to detect and replace personal names."""

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Aisha Alice Amanda Amelia Amy Ana Angela Ann Anna Anne Ashley Barbara Betty Camille Carmen Catherine "
        "Charlotte Christine Claire Claudia Cynthia Deborah Diana Donna Dorothy Elena Elizabeth Emily Emma Fatima "
        "Francesca Giulia Hannah Helen Helga Ingrid Isabel Jane Jennifer Jessica Julia Karen Katherine Kimberly Laura "
        "Linda Lisa Lucía Margaret Maria Marie Mary María Melissa Michelle Monika Nancy Nicole Olivia Patricia Priya "
        "Rachel Rebecca Sabine Sandra Sarah Sharon Sofia Sophie Stephanie Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Alexander Ali Andrew Anthony Antonio Benjamin Bob Brian Carlos Charles Christopher Daniel David Diego "
        "Donald Edward Eric François Gary George Giovanni Hans Henry Jacob Jacques James Jason Javier Jeffrey John "
        "Jonathan Joseph Joshua José Juan Jürgen Kenneth Kevin Klaus Louis Luis Marco Matthew Michael Miguel Mohammed "
        "Nicholas Omar Patrick Paul Peter Pierre Rahul Richard Robert Ronald Ryan Samuel Scott Stefan Stephen Steven "
        "Thomas Timothy William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Honorifics, by the gender they imply. A capitalised word that follows one is treated as a name.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Ms Señora Sra Госпожа".split(),
    "male": "Herr Monsieur Mr Señor Господин".split(),
    None: "Dr Prof".split(),
}

# Lower-case particles that can appear within a name.
NAME_PARTICLES = (
    "al bin da de del della der di dos du ibn la le ten ter van von zu".split()
)

# Words that are often capitalised next to a name without being part of it.
NAME_STOPWORDS = "And At Cheers Dear For Hello Hi In Is No Of On Regards Sincerely Sorry Thanks The To Was Yes".split()

# Names that are also ordinary words.
AMBIGUOUS_NAMES = "April August Bill Hope June March Mark May Rose Will".split()

# Suffixes that indicate gender and are therefore preserved when a name is replaced.
GENDERED_ENDINGS = (
    "a dóttir ev eva ov ova ová ska ski son а ев ева ин ина ов ова ская ский α ας ης ος ου"
).split()

# Generated words alternate between the two letter sets: consonants and vowels, where a script has them.
# Letters of any other script are replaced by Latin ones.
ALPHABETS = {
    "Latin": ("bcdfghklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстфх", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αειου"),
    "Armenian": ("բգդզլկմնպսվտր", "աեիո"),
    "Georgian": ("ბგდვზკლმნრსტ", "აეიოუ"),
    "Hebrew": ("בגדזחטלסקרשת", "אהוי"),
    "Arabic": ("بتجحدرسعفقكلمن", "اوي"),
    "Devanagari": ("कगचजतदपबस", "नमयरलव"),
    "Thai": ("กขคจชดตทบปพส", "งนมยรลว"),
    "Hangul": ("강김박서송윤이장정조최한", "민수연영우준지진현호"),
    "Hiragana": ("かきくさしたちなはまみやゆ", "あいうえおこのり"),
    "Katakana": ("カキクサシタチナハマミヤユ", "アイウエオコノリ"),
    "Han": ("王李林周高何田山中石白方", "明文安平美光大春玉青"),
}
