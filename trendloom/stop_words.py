"""Stop words that carry no product intent."""

# English function words and generic shopping terms, in alphabetical order.
STOP_WORDS = tuple("""
    a about accessories am an and apparel are as at baby be because been being both boy boys but
    buy by cheap clothes clothing collection did discount do does doing during fashion female find
    fit for free from get girl girls had has have having he her hers him his how i if in into is
    it item items its just kids look looking male me men mens my myself new of off on online onto
    or our ours ourselves out outfit over price product sale she shipping shop size so store style
    such than that the their them then these they this those through to toddler under unisex was
    we wear were what when where which while who why with women womens you your yours
    """.split())
