"""Answer plain-English questions from the gold tables.

Questions are rows, like any other input: they are matched against a vocabulary and the area names
in the data, and then joined to the gold tables, so one pass answers any number of them. No language
model is involved. Every answer states how its question was parsed, and a question with an
unrecognized word is rejected rather than answered with that word ignored.
"""
