"""Operators for preparing language-model training text, each a job over a table of documents.

``language`` and ``toxicity`` classify texts, ``neardup`` and ``repeats`` find copied text,
``decontaminate`` finds benchmark passages, ``secrets`` keeps a ledger of scanned contents,
``quality`` combines weak rules, ``sharding`` places documents on a ring, ``tokencount`` and
``transducer`` apply byte-pair vocabularies. ``queries`` runs each over a folder of tables.
"""
