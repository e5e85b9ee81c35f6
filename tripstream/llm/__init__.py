"""Training-data operators over document tables.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables under a base folder.
"""
