SELECT unnest([
    'titles', 'insurance_companies', 'insurance_plans', 'hospitals', 'contact_types',
    'appointment_descriptions', 'procedures', 'appointment_description_procedures',
    'letter_categories', 'scan_categories', 'contacts', 'patients', 'medical_histories',
    'personal_histories', 'episodes', 'patient_contact_details', 'appointments', 'surgeries',
    'letters', 'scan_documents'
]) AS table_name
