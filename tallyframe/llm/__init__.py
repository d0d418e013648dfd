"""Preparation of text for language-model training: cleaning, de-duplication,
tokenisation and packing, each as a Spark job over a table of documents."""
