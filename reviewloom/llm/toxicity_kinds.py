"""Seed lexicon for inferring toxicity subcategories from binary toxic/non-toxic labels."""

# Common English seed words per subcategory, in lowercase. Keys are in classifier chain order.
SEED_LEXICON = {
    "insult": (
        "clown coward creep cretin dumb fool idiot idiotic ignorant imbecile incompetent jerk liar "
        "loser moron pathetic stupid ugly useless worthless"
    ).split(),
    "obscenity": "arse asshole bastard bitch bullshit crap damn fuck fucking piss shit".split(),
    "hatred": (
        "despise disgusting filth filthy garbage hate parasite scum subhuman trash vermin vile"
    ).split(),
    "threat": "beat burn destroy die hang hurt kill murder punch shoot stab strangle".split(),
}
