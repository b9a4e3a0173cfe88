SELECT * FROM message_documents
