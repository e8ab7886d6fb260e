"""Operators for preparing language-model training data: language
identification, duplicate removal, personal-data masking, source mixing,
tokenization, vector search and web archives."""
