"""Spark ML pipeline stages that compose with MLlib's built-in stages and are saved and loaded the same way.

    model = Pipeline(stages=[
        TextCleaner(),
        SentenceEncoder(modelPath="models/encoder", inputCol="document"),
        NetworkClassifier(),
    ]).fit(examples)

A saved pipeline bundles the encoder's files, so it is self-contained and portable. Every stage preserves
all rows and columns, and a null input produces a null output. Parameter names follow MLlib conventions.
"""
