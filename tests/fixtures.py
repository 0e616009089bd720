"""Small inputs built by the tests themselves."""

import gzip
import os

# Hand-written dump lines covering the parsing and filtering rules.
DUMPS = {
    "pageviews-20240101-000000.gz": [
        "fr Tour_Eiffel 10 0",
        "fr.m Tour_Eiffel 5 0",
        "en Tour_Eiffel 900 0",
        "fr.b Tour_Eiffel 800 0",
        "fr Accueil 100 0",
        "fr Spécial:Recherche 50 0",
        "fr Colisée 7 0",
        "fr Discussions 7 0",
    ],
    "pageviews-20240101-230000.gz": [
        "fr Tour_Eiffel 2",
        "fr tour_eiffel 3 0",
        "fr Discussion_utilisateur:Zed 40 0",
        "fr Talk:Pont 4 0",
        "fr - 30 0",
        "fr Court",
        "fr Mauvais n/a 0",
        "fr  Double 6 0",
        "",
    ],
    "pageviews-20240103-000000.gz": [
        "fr.m Tour_Eiffel 1.9 0",
        'fr "Oui",_non 2 0',
        "fr Négatif -1 0",
        "fr Trop 9223372036854775808 0",
    ],
    "stray.gz": ["fr Tour_Eiffel 20 0"],
}


def write_dumps(root: str, month: str = "2024-01", dumps: dict = DUMPS) -> str:
    """Write gzip dumps into ``<root>/<month>/`` and return ``root``."""
    folder = os.path.join(root, month)
    os.makedirs(folder, exist_ok=True)
    for name, lines in dumps.items():
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8", newline="\n") as f:
            f.write("\n".join(lines) + "\n")
    return root
