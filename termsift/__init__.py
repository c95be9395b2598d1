"""termsift: chi-square term selection over labelled text, built on Spark DataFrames.

The package finds the terms that best distinguish each category of a labelled
corpus (product reviews, for example). Every step is a DataFrame transformation:

* ``sources``   read review tables, landed JSON-lines files and stop lists
* ``functions`` column expressions: tokenizer profiles, JSON line checks, scores
* ``operators`` DataFrame operators: documents, counts, scores, rankings, reports
* ``plans``     complete jobs over a folder of tables, one function per job
* ``streaming`` the same jobs kept current over files that keep landing
* ``sinks``     writers for count tables, reports and quarantines
"""

from termsift.functions.text import PROFILES, terms, tokens
from termsift.operators.counts import document_counts
from termsift.operators.documents import labelled_documents
from termsift.operators.scoring import chi_square_scores, contingency_table, top_terms

__all__ = [
    "PROFILES",
    "terms",
    "tokens",
    "document_counts",
    "labelled_documents",
    "contingency_table",
    "chi_square_scores",
    "top_terms",
]
