SELECT * FROM event_documents
