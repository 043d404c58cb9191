"""Lowercase word lists."""

# The most common function words in English, French, German and Spanish.
STOP_WORDS = {
    "en": "a an and are as at be but by for from has have he i in is it not of on or she that the "
    "they this to was we were with you",
    "fr": "à au avec ce dans de des du elle en est et il je la le les ne nous ou par pas pour que "
    "qui se sur un une vous",
    "de": "als auch auf das dem den der des die ein eine er es für ich im in ist mit nicht sich "
    "sie und von wir zu",
    "es": "a al como con de del el en es la las lo los no o para por que se su un una y",
}

# Month names in calendar order.
MONTHS = {
    "en": "january february march april may june july august september october november december",
    "fr": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "de": "januar februar märz april mai juni juli august september oktober november dezember",
    "es": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre "
    "diciembre",
}

# Common sentence-initial words in English questions. These are not names even when capitalized.
QUESTION_OPENERS = (
    "after before calculate can compute did do does each every find given her his how if let now "
    "so suppose their then there what when where which while who why"
)

# English number words.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion dozen"
)

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = (
    "mm cm m km ft yd mi meter meters metre metres centimeter centimeters centimetre centimetres "
    "kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles "
    "mg g kg lb lbs oz gram grams kilogram kilograms ounce ounces pound pounds ton tons tonnes "
    "ml l liter liters litre litres gallon gallons cup cups "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "mph kph cent cents dollar dollars euro euros yen $ € £ ¥ percent % degree degrees °"
)


def all_stop_words() -> list[str]:
    """Return the sorted, deduplicated stop words across all languages."""
    return sorted({word for words in STOP_WORDS.values() for word in words.split()})
