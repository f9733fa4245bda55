"""Models for spam classification, language detection, named entity recognition and embeddings.

Models take a DataFrame with a `text` column. The remaining columns must form a unique key and are passed
through. Classifiers add `prediction`; taggers take `(id, text)` and return entity mentions.
"""
