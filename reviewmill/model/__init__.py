"""The complaint classifier: TF-IDF features and multinomial logistic regression."""
