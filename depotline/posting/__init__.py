"""Validate and apply queued posting requests.

Processing is set-based, but the result always matches processing the requests sequentially in
``request_id`` order, with each request seeing the changes made by earlier accepted requests.

``rules`` defines when a request is rejected, ``context`` looks up the data that the rules need,
and ``effects`` defines what an accepted request changes. The jobs in ``orders``, ``reservations``,
``deliveries`` and ``production`` each handle their own request types; ``cycles`` handles all the
requests of a business process together, and ``settlement`` accepts or rejects them. ``queue``
prevents a request from being applied twice, and ``identities`` assigns ids to new rows.
"""
