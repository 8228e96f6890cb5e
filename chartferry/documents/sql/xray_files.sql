SELECT study.digirad_id, role.name AS source_table, role.attached_file_id,
       study.patient_id, study.dated_at
FROM source_tie image
JOIN source_tie study ON study.table_name = 'digirad' AND study.digirad_id = image.digirad_id,
LATERAL (VALUES ('image_digirad_final', image.final_attached_file_id),
                ('image_digirad_original', image.original_attached_file_id),
                ('image_digirad_dicom', image.dicom_attached_file_id)) role(name, attached_file_id)
WHERE image.table_name = 'digirad_image' AND role.attached_file_id IS NOT NULL
GROUP BY ALL
