"""cardaudit: after-the-fact controls of a card-fraud back office, as Spark jobs.

Three controls check how blocked cards and operations were handled: whether clients were
called (and called back) in time, whether SMS notices match CRM records, and whether each
card's current status agrees with CRM. Each control is a set of lazy DataFrame plans built
from reusable operators in :mod:`cardaudit.operators`.
"""
