"""Default rule lists of the page-view jobs and the stack check.

The lists are parameters of the operators; these are only their defaults.
"""

# Site codes of French Wikipedia: desktop and mobile.
FRENCH_PROJECTS = ("fr", "fr.m")

# Titles dropped from the ranking by exact match: the home pages and the "-" placeholder.
HOME_TITLES = ("-", "Accueil", "Main_Page", "Wikipédia:Accueil_principal")

# Namespace prefixes dropped from the ranking; literal, case-sensitive starts of a title.
NAMESPACE_PREFIXES = (
    "Aide:",
    "Category:",
    "Catégorie:",
    "Discussion:",
    "Discussion_",
    "Fichier:",
    "File:",
    "Help:",
    "MediaWiki:",
    "Module:",
    "Modèle:",
    "Portail:",
    "Portal:",
    "Project:",
    "Projet:",
    "Référence:",
    "Special:",
    "Spécial:",
    "Sujet:",
    "Template:",
    "User:",
    "Utilisateur:",
    "Wikipedia:",
    "Wikipédia:",
)

# Containers the monitoring stack needs in every health check.
REQUIRED_SERVICES = ("spark-master", "spark-history", "prometheus", "grafana", "cadvisor")

# Scrape job of the worker targets and of the cluster master.
WORKER_JOB = "spark-workers"
MASTER_JOB = "spark-master"
