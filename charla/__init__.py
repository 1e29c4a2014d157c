"""charla: conversation analytics for a customer-support chatbot, on Spark.

Raw chat session documents are unpacked into messages, rebuilt into one
conversation per session and UTC day, measured (engagement, claims, surveys,
net satisfaction), checked for breakdowns and labelled with rule-based
sentiment.  Every step is a DataFrame operator; ``charla.jobs`` holds ready
entry points that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
